"""Stored frames: rows of some megabytes are written and read one at a time."""

import glob

import pyarrow.parquet as pq

from spendlens.llm.text import stored
from spendlens.session import checkpoint_root


def test_large_rows_have_row_groups_of_their_own(spark):
    found = stored(spark.range(12).repartition(2), "stored-large-rows", large_rows=True)
    assert sorted(r["id"] for r in found.collect()) == list(range(12))
    folder = checkpoint_root(spark).removeprefix("file:")
    files = [pq.ParquetFile(f) for f in glob.glob(f"{folder}/stored-large-rows-*/*.parquet")]
    assert sum(f.num_row_groups for f in files) == sum(f.metadata.num_rows for f in files) >= 12
