"""File access on shared storage and atomic publishing of versioned output folders.

Nothing here deletes or overwrites data. A job publishes a new numbered version of its output folder
and readers use the latest complete one, so a failed job leaves the previous result intact.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmrisk.session import run_concurrently, scratch_root

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs, quoted empty fields stay strings and only unquoted ones are null.
KEEP_EMPTY_STRINGS = {"nullValue": "\0"}

LATEST_FOLDER = "latest"

_VERSION_PATTERN = re.compile(r"edition-(\d+)")
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        file_system, path = self._hadoop()
        return bool(file_system.globStatus(path))

    def require(self) -> Location:
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        # Concatenate the paths in the JVM to fetch the whole listing in one Py4J call.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write a small new file."""
        file_system, path = self._hadoop()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def write_json(self, record: Any) -> None:
        """Write one small record as a new JSON file."""
        self.write_bytes(json.dumps(record, indent=2, ensure_ascii=False).encode())

    def read_json(self) -> Any:
        """Read a record written by :meth:`write_json`."""
        file_system, path = self.require()._hadoop()
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def mark(self) -> None:
        """Create an empty marker file, which is atomic on every file system."""
        self.write_bytes(b"")

    def write_csv(self, df: DataFrame) -> None:
        """Write a new folder of CSV files with headers; a local DataFrame produces a single file."""
        (df.coalesce(1) if df.isLocal() else df).write.options(**CSV_DIALECT).csv(
            self.path
        )

    def write_report(self, df: DataFrame) -> None:
        """Like :meth:`write_csv`, but coalesce to a single file. Use for small, bounded results."""
        self.write_csv(df.coalesce(1))

    def read_csv(self, schema: StructType | str | None = None) -> DataFrame:
        """Read :meth:`write_csv` output with text unchanged; without a schema all columns are strings."""
        reader = self.spark.read.options(
            **CSV_DIALECT, **KEEP_EMPTY_STRINGS, multiLine=True
        )
        return reader.csv(self.require().path, schema)

    def write_parquet(
        self, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a new Parquet table and read it back."""
        df.write.parquet(self.path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def write_table(self, df: DataFrame, csv: bool = False) -> DataFrame:
        """Write a new table as Parquet or CSV and read it back."""
        if not csv:
            return self.write_parquet(df)
        self.write_csv(df)
        return self.read_csv(df.schema)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        file_system, path = self._hadoop()
        if target.exists() or not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def read_parquet(self) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.require().path)

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique folder location in the cluster's shared scratch space."""
    return Location(spark, scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def write_reports(
    reports: Mapping[str, Callable[[], DataFrame]], folder: Location
) -> None:
    """Compute independent reports concurrently and write each as CSV under its name."""

    def write(name: str) -> None:
        (folder / name).write_csv(reports[name]())

    run_concurrently(folder.spark, [partial(write, name) for name in reports])


@contextmanager
def publish(folder: Location) -> Iterator[Location]:
    """Yield the folder for the next version, which becomes current if the block succeeds."""
    version = _version_folder(folder, max(_list_version_numbers(folder), default=0) + 1)
    yield version
    (version / _COMPLETE_MARKER).mark()


def promote_latest(version: Location, folder: Location) -> None:
    """Move a version's ``latest`` folder into ``folder`` to give external readers a stable path.

    Any previous ``latest`` folder is archived inside this version as ``superseded``.
    """
    if (folder / LATEST_FOLDER).exists():
        (folder / LATEST_FOLDER).move_to(version / "superseded")
    (version / LATEST_FOLDER).move_to(folder / LATEST_FOLDER)


def get_current_version(folder: Location) -> Location | None:
    """Return the latest fully published version, or None if there is none."""
    for number in sorted(_list_version_numbers(folder), reverse=True):
        if (_version_folder(folder, number) / _COMPLETE_MARKER).exists():
            return _version_folder(folder, number)
    return None


def require_current_version(folder: Location) -> Location:
    """Return the current version, or raise ``FileNotFoundError`` if none has been published."""
    version = get_current_version(folder)
    if version is None:
        raise FileNotFoundError(f"{folder.path} holds no complete edition")
    return version


def _version_folder(folder: Location, number: int) -> Location:
    return folder / f"edition-{number:06d}"


def _list_version_numbers(folder: Location) -> list[int]:
    return [
        int(match[1])
        for name in folder.names()
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]
