"""Bringing loosely written text columns into a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.columns import parse_number

MISFITS = "misfits"


def typed(text: Column, kind: T.DataType) -> Column:
    """The text as a value of ``kind``, or null where it isn't one; ``3.0`` is a whole number, ``3.5`` isn't."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        exact = F.trim(text).try_cast("decimal(38,10)")
        return F.when(exact == F.floor(exact), exact).try_cast(kind)
    if isinstance(kind, T.FractionalType):
        return parse_number(text).try_cast(kind)
    return F.trim(text).try_cast(kind)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found by name in any case and order, and ``misfits``: column and text of each value that isn't of its type.

    Columns that the frame lacks are null; columns that the schema lacks are dropped.
    """
    names = {c.lower(): c for c in reversed(df.columns)}
    columns, misfits = [], []
    for field in schema.fields:
        if field.name.lower() not in names:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = df[names[field.name.lower()]].cast("string")
        value = typed(text, field.dataType)
        columns.append(value.alias(field.name))
        misfits.append(F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(field.name).alias("column"), text.alias("text"))))
    found = F.array_compact(F.array(*misfits)) if misfits else F.array().cast("array<struct<column:string,text:string>>")
    return df.select(*columns, found.alias(MISFITS))
