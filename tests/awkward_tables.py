"""Builds a copy of the sample tables with synthetic hot keys, duplicates and edge-case values."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FACT_TABLES = (
    "firms",
    "new_firms",
    "firm_lines",
    "firm_updates",
    "panel_scores",
    "score_events",
)
REFERENCE_TABLES = ("municipalities", "province_fixes", "map_shapes", "segment_centres")
EVENT_TABLES = ("firm_updates", "score_events")

COMMON_EDGE_CASE_STRINGS = ("", " ", "a\nb", 'c\r\n"d"', None)
RARE_EDGE_CASE_STRINGS = (
    "e\rf",
    "\\",
    "#",
    "﻿x",
    "\U0001f600",
    "￿",
    "null",
    "MISSING",
    "İß",
)
EDGE_CASE_AMOUNTS = (-0.0, 0.0, 1e-6, 1e12, -1e12, None, float("nan"))


def write_edge_case_tables(source: str, target: Path) -> str:
    """Write the edge-case tables, each shuffled across three files, and return the output folder."""
    for name in FACT_TABLES + REFERENCE_TABLES:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        rows = table.to_pylist()
        if name in FACT_TABLES:
            rows = [
                _inject_edge_cases(row, hot_company=name in EVENT_TABLES)
                for row in rows
            ]
        if name in EVENT_TABLES:
            rows += rows[:1] * (len(rows) // 2)
        random.Random(name).shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, folder / f"{part}.parquet")
    return str(target)


def _inject_edge_cases(row: dict, hot_company: bool) -> dict:
    """Replace some values with edge cases, seeding from the row so that duplicates stay identical."""
    rng, overrides = random.Random(repr(row)), {}
    for name in ("province", "sector"):
        if rng.random() < 0.7:
            overrides[name] = rng.choice(
                COMMON_EDGE_CASE_STRINGS * 5 + RARE_EDGE_CASE_STRINGS
            )
    for name in ("sales_revenue", "net_income", "financial_expenses"):
        if rng.random() < 0.05:
            overrides[name] = rng.choice(EDGE_CASE_AMOUNTS)
    company_id = 1 if hot_company and rng.random() < 1 / 3 else row.get("company_id", 0)
    overrides["company_id"] = (company_id - 300) * 10**14
    return {name: overrides.get(name, value) for name, value in row.items()}
