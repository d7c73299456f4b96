"""Delimited text that keeps every value exactly and has one row per line.

Inside text values a backslash is written as two, a line feed as ``\\n`` and a
carriage return as ``\\r``; null is ``\\N``.  So null, the empty string and a
stored ``\\N`` stay apart, and as no row spans lines, Spark can split large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options of Spark's CSV reader and writer, and of catalog tables over such files.
LAYOUT = {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def escaped(df: DataFrame) -> DataFrame:
    """The frame with its text values as they are written."""
    def write(c: str):
        doubled = F.replace(F.col(c), F.lit("\\"), F.lit("\\\\"))
        return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return df.withColumns({c: write(c) for c in _texts(df)})


def unescaped(df: DataFrame) -> DataFrame:
    """The frame with its text values as they were before ``escaped``."""
    def breaks(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return df.withColumns({c: F.array_join(F.transform(F.split(c, r"\\\\", -1), breaks), "\\") for c in _texts(df)})
