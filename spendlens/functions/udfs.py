"""User-registered scalar functions, callable by name from SQL or DataFrame code.

Registration wraps a pandas function as a vectorised (Arrow-batched) UDF,
so user code runs once per batch of rows, not once per row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def register_scalar(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str):
    """Register ``fn`` (pandas Series in, Series out) under ``name`` for SQL and ``call_udf``."""
    udf = pandas_udf(fn, returnType=return_type)
    return spark.udf.register(name, udf)


def call_registered(name: str, *cols: Column | str) -> Column:
    """Apply a registered function by name."""
    return F.call_udf(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def mask_card(numbers: pd.Series) -> pd.Series:
    """Card numbers with all but the first four and last four digits hidden."""
    s = numbers.astype("string")
    return (s.str[:4] + s.str[4:-4].str.replace(r"[0-9]", "*", regex=True) + s.str[-4:]).astype(object)


def amount_band(amounts: pd.Series, limits: pd.Series) -> pd.Series:
    """``high`` above the limit, ``low`` at or below it, null without an amount."""
    band = pd.Series(["low"] * len(amounts), index=amounts.index, dtype=object)
    band[amounts > limits] = "high"
    band[amounts.isna()] = None
    return band
