"""Spark session setup, shared scratch storage and helpers for running jobs concurrently."""

import posixpath
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods over 8,000 bytes. Setting this limit makes Spark split the
# generated code for wide feature rows, which then runs several times faster.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def get_session(app_name: str = "firmrisk") -> SparkSession:
    """Get or create a session; master, memory and partition counts come from ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=WIDE_ROW_SETTINGS)
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="firmrisk-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def in_background[**P](
    spark: SparkSession, action: Callable[P, None]
) -> Iterator[Callable[P, None]]:
    """Yield a function that runs ``action`` asynchronously. On exit, wait and raise any failure."""
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(*args: P.args, **kwargs: P.kwargs) -> None:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(action), *args, **kwargs)
            )

        yield submit
        for future in futures:
            future.result()
