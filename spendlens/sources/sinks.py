"""Writers: Parquet, bounded JSON, delimited text and keyed upsert tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spendlens.session import cut_lineage
from spendlens.sources.delimited import LAYOUT, escaped

BUCKET = "_bucket"
PERIOD = "_period"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_json(df: DataFrame, path: str, max_files: int = 5) -> None:
    """JSON lines, replacing earlier output, in at most ``max_files`` files.

    ``repartition`` rather than ``coalesce``: coalescing would pull the
    upstream aggregation into ``max_files`` tasks as well.
    """
    df.repartition(max_files).write.mode("overwrite").json(path)


def write_text_lines(df: DataFrame, path: str, col: str = "value", single_file: bool = False,
                     mode: str = "overwrite") -> None:
    """One line per row from a string column; one file only on request."""
    out = df.select(F.col(col).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "~", header: bool = True,
                    single_file: bool = False) -> None:
    """Delimited text from which ``read_delimited`` gets every value back exactly."""
    out = df.repartition(1) if single_file else df
    escaped(out).write.mode("overwrite").options(**LAYOUT, sep=sep, header=header).csv(path)


def key_bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, deterministically (the largest remaining values).

    A grouped ``max`` of a struct is partially aggregated, so keys with many
    rows are combined on the map side; replaying the same batch picks the
    same row again.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    return df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row")).select(*keys, "_row.*")


def upsert_keyed(df: DataFrame, target: str, keys: Sequence[str], mode: str = "append",
                 buckets: int = 16, day_key: str | None = None, period: str = "month") -> None:
    """Keyed write on plain Parquet: rows replace stored rows with the same key.

    The table is partitioned by a hash bucket of the key, and first by the
    ``period`` (``"day"`` or ``"month"``) of ``day_key`` when given (a key
    that holds a time), so a batch of recent rows touches only recent
    periods; pick ``"day"`` and more buckets as volume grows.
    ``overwrite`` replaces the whole table; ``append`` rewrites only the
    partitions the batch touches (dynamic partition overwrite), merging
    stored rows whose keys the batch does not hold.  Replaying a batch
    leaves the table unchanged.  Limits: one writer at a time, and a
    multi-partition write is not atomic.
    """
    spark = df.sparkSession
    batch = one_row_per_key(df, keys).withColumn(BUCKET, key_bucket(keys, buckets))
    parts = [BUCKET]
    if day_key is not None:
        fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}[period]
        batch = batch.withColumn(PERIOD, F.date_format(F.col(day_key), fmt))
        parts = [PERIOD, BUCKET]
    if mode == "overwrite":
        batch.write.mode("overwrite").partitionBy(*parts).parquet(target)
        return
    try:
        stored = spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        batch.write.mode("overwrite").partitionBy(*parts).parquet(target)
        return
    # At most (days x buckets) rows: bounded by the partition layout, not the data.
    touched = batch.select(*[F.col(p).alias(f"_t{p}") for p in parts]).distinct()
    on = None
    for p in parts:
        cond = F.col(p).eqNullSafe(F.col(f"_t{p}"))
        on = cond if on is None else on & cond
    stored_touched = stored.join(F.broadcast(touched), on, "left_semi")
    incoming = batch.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
    same_key = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_in_{k}"))
        same_key = cond if same_key is None else same_key & cond
    kept = stored_touched.join(incoming, same_key, "left_anti")
    merged = cut_lineage(kept.unionByName(batch.select(*stored.columns)))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(target))


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """Current content of a keyed table, without the layout columns."""
    return spark.read.parquet(target).drop(BUCKET, PERIOD)


LOOKUP_BUCKETS = 64


def write_lookup(df: DataFrame, target: str, key: str, order: Sequence[str] = (), buckets: int = LOOKUP_BUCKETS) -> None:
    """A table in which ``look_up`` finds the rows of one key (a text) by reading a small part.

    Rows lie in buckets by the key's hash, sorted, with Parquet's Bloom filters on the key.  Several tasks write a
    bucket that one frequent key fills.
    """
    placed = df.withColumn(BUCKET, key_bucket([key], buckets)).hint("rebalance", BUCKET)
    (placed.sortWithinPartitions(BUCKET, key, *order).write.option(f"parquet.bloom.filter.enabled#{key}", "true")
     .partitionBy(BUCKET).parquet(target))


def look_up(spark: SparkSession, target: str, key: str, value: str, buckets: int = LOOKUP_BUCKETS) -> DataFrame:
    """The rows of one key in a table that ``write_lookup`` wrote with as many buckets."""
    bucket = F.pmod(F.xxhash64(F.lit(value)), F.lit(buckets)).cast("int")
    return spark.read.parquet(target).where((F.col(BUCKET) == bucket) & (F.col(key) == value)).drop(BUCKET)
