"""Publish a table as a folder of files that a file stream can watch.

Streaming jobs consume a landing folder the way they would consume a
message topic.  Publishing history into such a folder (split into several
files in a chosen order) replays it as a stream: the file source then
delivers a bounded number of files per micro-batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from spendlens.sources.sinks import write_delimited

ROWS_PER_FILE = 1_000_000


def publish_files(df: DataFrame, folder: str, files: int = 4, order: Sequence[Column | str] = (),
                  fmt: str = "parquet", header: bool = True) -> str:
    """Write ``df`` into ``folder`` as about ``files`` files, earlier ``order`` ranges first.

    Larger tables get more files, of about ``ROWS_PER_FILE`` rows each: one task writes a file, and one may read it.
    """
    files = max(files, math.ceil(df.count() / ROWS_PER_FILE))
    out = df.repartitionByRange(files, *order) if order else df.repartition(files)
    if fmt == "csv":
        write_delimited(out, folder, sep=",", header=header)
    else:
        out.write.mode("overwrite").format(fmt).save(folder)
    return folder
