"""Feature preparation for the Spark ML jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def hash_unit(*cols: Column | str, seed: int = 42) -> Column:
    """A stable pseudo-random number in [0, 1) from column values and a seed."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def hash_split(df: DataFrame, train_share: float, *key: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train/test split decided by a hash of ``key``: stable under repartitioning,
    and rows sharing a key always fall on the same side."""
    u = hash_unit(*key, seed=seed)
    return df.where(u < train_share), df.where(u >= train_share)


def split_label(train_share: float, *key: str, seed: int = 42) -> Column:
    """``train`` or ``test`` per row, decided as in ``hash_split``."""
    return F.when(hash_unit(*key, seed=seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def without_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def auto_feature_pipeline(schema: T.StructType, exclude: Sequence[str], out: str = "features",
                          one_hot: bool = True, handle_invalid: str = "error") -> tuple[Pipeline, list[str]]:
    """A pipeline built from a schema: strings indexed (most frequent first) and
    one-hot encoded with the last index dropped, numbers passed through, in
    schema order; other types ignored.  With ``handle_invalid="keep"``
    unseen or null strings get a slot of their own.  Returns the pipeline and
    the numeric columns it reads."""
    stages, inputs, numeric = [], [], []
    for field in schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, T.StringType):
            idx = f"{field.name}__idx"
            stages.append(StringIndexer(inputCol=field.name, outputCol=idx, stringOrderType="frequencyDesc",
                                        handleInvalid=handle_invalid))
            if one_hot:
                vec = f"{field.name}__vec"
                stages.append(OneHotEncoder(inputCol=idx, outputCol=vec, dropLast=True,
                                            handleInvalid=handle_invalid))
                inputs.append(vec)
            else:
                inputs.append(idx)
        elif isinstance(field.dataType, NUMERIC):
            inputs.append(field.name)
            numeric.append(field.name)
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep"))
    return Pipeline(stages=stages), numeric


def as_vector(cols: Sequence[str], out: str = "features") -> Column:
    """Numbers to one dense ML vector column."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias(out)


def as_array(vec: str) -> Column:
    return vector_to_array(F.col(vec))


def standardize(df: DataFrame, cols: Sequence[str], out: str = "scaled") -> DataFrame:
    """(value - mean) / sample standard deviation per column, 0.0 where the deviation is 0.

    The statistics are one aggregate row, broadcast to every task.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    scaled = [
        F.when(F.col(f"_s{i}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}"))
        for i, c in enumerate(cols)
    ]
    return df.crossJoin(F.broadcast(stats)).withColumn(out, F.array(*scaled)).drop(
        *[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))]
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev and variance, min and max per column, one row per column.

    One aggregation pass over the data; the per-column rows come from
    reshaping its single result row.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.var_samp(x).alias(f"v{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null_count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                        F.col(f"v{i}").alias("variance"), F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def vector_stats(df: DataFrame, col: str = "features") -> DataFrame:
    """Minimum, maximum, mean and sample variance of every position in a column of number arrays.

    Null arrays, null values and positions that a shorter array lacks don't count; a single value has variance 0.
    Every task sends one row for each position, and variances are merged from central moments, so large means do
    no harm.
    """
    values = df.select(F.posexplode(col).alias("feature", "value")).select("feature", F.col("value").cast("double").alias("value"))
    return values.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"))
