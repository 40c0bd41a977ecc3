"""Tests that the neighbour search and layout retain only their latest state on disk."""

import numpy as np
import pandas as pd
import pyarrow as pa
from firmrisk.operators.frames import find_block_boundaries
from firmrisk.schema import ID_COLUMN
from firmrisk.session import scratch_root
from firmrisk.sources.storage import Location
from tests.support import from_pandas


def measure_scratch_usage(spark, action):
    """Run ``action`` and return its result and the total size of new entries in the scratch directory."""
    scratch_dir = Location(spark, scratch_root(spark))
    existing_names = set(scratch_dir.names())
    result = action()
    return result, sum(
        (scratch_dir / name).size()
        for name in set(scratch_dir.names()) - existing_names
    )


def test_block_boundaries_split_each_curve_into_full_blocks(spark):
    keys_df = spark.range(22).selectExpr("id % 2 AS curve", "id DIV 2 AS key")
    boundaries = find_block_boundaries(keys_df, block_rows=3, rows=11, partitions=4)
    assert boundaries.select(["curve", "key"]).to_pydict() == {
        "curve": [0, 0, 1, 1],
        "key": [3, 6, 3, 6],
    }


def make_firms_with_neighbours(num_rows):
    """Build firms with random coordinates, each with the next three firms as its neighbours."""
    pdf = pd.DataFrame(
        np.random.default_rng(6).normal(size=(num_rows, 2)), columns=["x", "y"]
    )
    neighbour_ids = list((np.arange(num_rows)[:, None] + [1, 2, 3]) % num_rows)
    return pdf.reset_index(names=ID_COLUMN).assign(
        neighbours=neighbour_ids, distances=[[1.0, 2.0, 4.0]] * num_rows
    )
