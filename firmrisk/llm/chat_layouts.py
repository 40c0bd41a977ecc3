"""Normalize chat records of mixed layouts into canonical turns using schema fingerprints.

Each record is a JSON object. Its field paths, such as ``prompt`` or ``messages[].role``, are sorted
and hashed, and the hash selects one of the declarative :data:`LAYOUTS`. Fields not used by any layout
are ignored. The conversion uses only row-level built-in expressions.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.llm.corpus import let, alias_columns, text_or_empty

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Field:
    """Maps a text field to a fixed-role turn, appending an optional second field after a blank line."""

    name: str
    role: str
    addition: str | None = None
    optional: bool = False

    def types(self) -> dict[str, str]:
        return {name: "string" for name in (self.name, self.addition) if name}

    def paths(self) -> dict[str, bool]:
        """Map each field path to whether it is required."""
        return {name: name == self.name and not self.optional for name in self.types()}

    def turns(self, record: Column) -> Column:
        texts = [record[self.name]]
        if self.addition:
            texts.append(F.when(record[self.addition] != "", record[self.addition]))
        turn = _build_turn(F.lit(self.role), F.concat_ws("\n\n", *texts))
        return F.when(record[self.name].isNotNull(), F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class Messages:
    """Maps each object in an array to a turn, using ``aliases`` to normalize role names."""

    name: str
    role_key: str
    text_key: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def types(self) -> dict[str, str]:
        return {self.name: "array<map<string, string>>"}

    def paths(self) -> dict[str, bool]:
        """Map each field path to whether it is required."""
        return {f"{self.name}[].{key}": True for key in (self.role_key, self.text_key)}

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = message[self.role_key]
            renamed = [
                F.when(role == alias, canonical)
                for alias, canonical in self.aliases.items()
            ]
            return _build_turn(F.coalesce(*renamed, role), message[self.text_key])

        return F.transform(record[self.name], to_turn)


Layout = Sequence[Field | Messages]

_SYSTEM = Field("system", "system", optional=True)
LAYOUTS: Mapping[str, Layout] = {
    "turns": [_SYSTEM, Messages("turns", "role", "text")],
    "messages": [_SYSTEM, Messages("messages", "role", "content")],
    "speakers": [
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "prompt_completion": [
        _SYSTEM,
        Field("prompt", "user"),
        Field("completion", "assistant"),
    ],
    "prompt_response": [
        _SYSTEM,
        Field("prompt", "user"),
        Field("response", "assistant"),
    ],
    "question_answer": [
        _SYSTEM,
        Field("question", "user", "context"),
        Field("answer", "assistant"),
    ],
    "instruction_output": [
        _SYSTEM,
        Field("instruction", "user", "input"),
        Field("output", "assistant"),
    ],
    "instruction_response": [
        _SYSTEM,
        Field("instruction", "user", "context"),
        Field("response", "assistant"),
    ],
}


def with_canonical_turns(
    df: DataFrame, column: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add each JSON record's ``fingerprint``, ``layout`` and ``turns`` (structs of role and text).

    Null top-level fields are treated as missing; a null role or text in a message becomes empty.
    Layout and turns are null if the record is null, is not JSON, has no messages or matches no layout.
    Rows are converted independently and in full, so duplicates get identical results and empty input
    gives empty output. Existing columns with the same names are overwritten.
    """
    parts = list(chain.from_iterable(layouts.values()))
    types = {name: dtype for part in parts for name, dtype in part.types().items()}
    known_paths = F.lit(sorted({path for part in parts for path in part.paths()}))
    layout_map = F.create_map(
        *map(F.lit, chain.from_iterable(_layouts_by_fingerprint(layouts).items()))
    )

    def convert(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            layout = F.try_element_at(layout_map, fingerprint)
            branches = [
                F.when(
                    layout == name,
                    F.concat(*(part.turns(record) for part in layout_parts)),
                )
                for name, layout_parts in layouts.items()
            ]
            fields = {
                "fingerprint": fingerprint,
                "layout": layout,
                "turns": F.coalesce(*branches),
            }
            return F.struct(*alias_columns(fields))

        paths = F.concat(
            *(_field_paths(record[name], name, dtype) for name, dtype in types.items())
        )
        return let(
            F.sha2(F.array_join(F.array_intersect(known_paths, paths), "\n"), 256),
            apply_layout,
        )

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
    converted_df = df.withColumn(
        "turns", let(F.from_json(column, schema, _UNLIMITED_STRING_OPTIONS), convert)
    )
    return converted_df.withColumns(
        {x: F.col("turns")[x] for x in ("fingerprint", "layout", "turns")}
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate turn rows (``conv_id``, ``turn``, ``role``, ``text``) into ``turns`` per ``conv_id``.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicates are kept,
    a null role or text becomes empty, and rows with a null id form one conversation.
    """
    turn = _build_turn(F.col("role"), F.col("text"))
    sortable_turn = F.struct(F.isnull("turn"), "turn", turn.alias("said"))
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["said"].alias("turns")
    )


def _layouts_by_fingerprint(layouts: Mapping[str, Layout]) -> dict[str, str]:
    """Index layout names by the fingerprint of their required paths plus each subset of optional ones."""
    lookup: dict[str, str] = {}
    for name, parts in layouts.items():
        paths = {
            path: required for part in parts for path, required in part.paths().items()
        }
        optional = [path for path, required in paths.items() if not required]
        for size in range(len(optional) + 1):
            for omitted in combinations(optional, size):
                digest = hashlib.sha256(
                    "\n".join(sorted(paths.keys() - omitted)).encode()
                ).hexdigest()
                if lookup.setdefault(digest, name) != name:
                    raise ValueError(
                        f"The layouts {lookup[digest]} and {name} have the same fields"
                    )
    return lookup


def _field_paths(value: Column, name: str, dtype: str) -> Column:
    """Return a top-level field's paths: its name if it is a string, otherwise one per message key."""
    if dtype == "string":
        paths = F.array(F.lit(name))
    else:
        keys = F.flatten(
            F.transform(F.array_compact(value), lambda message: F.map_keys(message))
        )
        paths = F.transform(
            F.array_distinct(keys), lambda key: F.concat(F.lit(f"{name}[]."), key)
        )
    return F.when(value.isNotNull(), paths).otherwise(F.array())


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    )
