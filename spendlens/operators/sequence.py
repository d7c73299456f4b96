"""Ordered scans without single-task windows.

A window partitioned by account sends every row of a hot account to one
task, and a window with no partition sends the whole table there.  These
helpers give each row its place in a global order instead:

1. range-partition the rows on the order keys and sort inside each
   segment (Spark samples the keys, so segments hold similar row counts
   whatever the key skew);
2. cut lineage so the segment layout and in-segment positions are fixed
   even if an executor is lost later;
3. add each segment's starting offset, computed from per-segment counts
   (one row per segment, so the broadcast is bounded by the partition
   count, not the data).

Bounded look-back and look-ahead (rolling means, lag, lead) then run as
ordinary windows per segment, after copying the few rows that sit just
across each segment border (the "halo") into the neighbouring segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import cut_lineage

SEG = "_seg"
POS = "_pos"
HOME = "_home"
HALO = "_halo"


def _segment_count(df: DataFrame, segments: int | None) -> int:
    if segments:
        return segments
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(df: DataFrame, order: Sequence[Column | str], segments: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based place in ``order``) and ``_seg`` (its segment).

    Rows that tie on every order key are placed in an arbitrary but fixed
    order, so callers should order by enough keys to make ties identical.
    """
    n = _segment_count(df, segments)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(SEG, F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    local = F.col("_mono") - F.shiftleft(F.col(SEG).cast("long"), 33)
    starts = segment_starts(ranged)
    return (
        ranged.join(F.broadcast(starts.select(SEG, "_start")), SEG)
        .withColumn(POS, F.col("_start") + local)
        .drop("_mono", "_start")
    )


def segment_starts(ranged: DataFrame) -> DataFrame:
    """One row per segment: its row count ``_n`` and first position ``_start``."""
    counts = ranged.groupBy(SEG).agg(F.count(F.lit(1)).alias("_n"))
    # One row per segment: an unpartitioned window here is bounded by the
    # number of segments, never by the data.
    before = Window.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))


def with_halo(indexed: DataFrame, before: int, after: int) -> DataFrame:
    """Rows of ``with_global_position`` plus copies of their border neighbours.

    Adds ``_home`` (the segment a row is evaluated in) and ``_halo`` (true
    for copies).  A window partitioned by ``_home`` and ordered by ``_pos``
    then sees ``before`` rows before and ``after`` rows after every home
    row; drop the ``_halo`` rows afterwards.
    """
    base = indexed.withColumn(HOME, F.col(SEG)).withColumn(HALO, F.lit(False))
    if before <= 0 and after <= 0:
        return base
    starts = segment_starts(indexed.select(SEG)).withColumn("_end", F.col("_start") + F.col("_n"))
    total = F.sum("_n").over(Window.partitionBy(F.lit(0)))
    wanted = []
    if before > 0:
        wanted.append(F.sequence(F.col("_start") - before, F.col("_start") - 1))
    if after > 0:
        wanted.append(F.sequence(F.col("_end"), F.col("_end") + after - 1))
    targets = (
        starts.where(F.col("_n") > 0)
        .withColumn("_total", total)
        .select(F.col(SEG).alias(HOME), F.col("_total"), F.explode(F.concat(*wanted)).alias("_want"))
        .where((F.col("_want") >= 0) & (F.col("_want") < F.col("_total")))
        .select(HOME, "_want")
    )
    # Only rows within ``before``/``after`` of their own segment's edge can
    # sit in another segment's halo; filter to those before the join.
    edges = starts.select(SEG, "_start", "_end")
    near_edge = (
        indexed.join(F.broadcast(edges), SEG)
        .where((F.col(POS) >= F.col("_end") - before) | (F.col(POS) < F.col("_start") + after))
        .drop("_start", "_end")
    )
    halo = (
        near_edge.join(F.broadcast(targets), F.col(POS) == F.col("_want"))
        .drop("_want")
        .withColumn(HALO, F.lit(True))
    )
    return base.unionByName(halo)


def home_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies and helper columns."""
    return df.where(~F.col(HALO)).drop(HALO, HOME, SEG)


def cumulative_sums(df: DataFrame, order: Sequence[Column | str], cols: Sequence[str],
                    segments: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: inclusive running sums of ``cols`` along ``order``.

    The running sum inside each range segment is an ordinary window per
    segment; the carry-in of every segment comes from the per-segment
    totals (one row per segment).  Ties on ``order`` are summed in a fixed
    but arbitrary order, so order by a unique key for exact results.
    """
    n = _segment_count(df, segments)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn(SEG, F.spark_partition_id()))
    totals = ranged.groupBy(SEG).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        SEG, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_carry_{c}") for c in cols]
    )
    local = Window.partitionBy(SEG).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(carries), SEG)
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_carry_{c}") + F.sum(c).over(local))
    return out.drop(SEG, *[f"_carry_{c}" for c in cols])


def trailing_range_totals(df: DataFrame, key: str, ts: str, row_id: str, width: int, value: str,
                          segments: int | None = None) -> DataFrame:
    """Per row: how many rows of the same ``key`` have ``ts`` in (ts - width, ts], and their ``value`` sum.

    ``ts`` is numeric (for example epoch seconds) and ``row_id`` unique.
    Instead of a window partitioned by key (one task per key, however hot),
    each row adds two probe rows at ``ts`` and ``ts - width``.  One running
    sum over the global order (key, ts, data before probes) gives every
    probe the total of the data rows at or before it; the difference of a
    row's two probes is its trailing total.  The running sum is the
    segment-wise ``cumulative_sums``, so no key is confined to one task.
    """
    data = df.select(F.col(key).alias("_k"), F.col(ts).cast("long").alias("_t"), F.lit(0).alias("_probe"),
                     F.col(row_id).alias("_id"), F.lit(0).alias("_side"), F.lit(1).alias("_n"),
                     F.col(value).cast("double").alias("_v"))
    upper = data.select("_k", "_t", F.lit(1).alias("_probe"), "_id", F.lit(1).alias("_side"),
                        F.lit(0).alias("_n"), F.lit(0.0).alias("_v"))
    lower = upper.select("_k", (F.col("_t") - width).alias("_t"), "_probe", "_id", F.lit(-1).alias("_side"),
                         "_n", "_v")
    both = data.unionByName(upper).unionByName(lower).withColumn("_v", F.coalesce("_v", F.lit(0.0)))
    order = [F.col("_k").asc_nulls_first(), F.col("_t").asc(), F.col("_probe").asc(), F.col("_id").asc(),
             F.col("_side").asc()]
    summed = cumulative_sums(both, order, ["_n", "_v"], segments)
    totals = summed.where(F.col("_probe") == 1).groupBy("_id").agg(
        F.sum(F.col("_side") * F.col("cum__n")).alias("trailing_count"),
        F.sum(F.col("_side") * F.col("cum__v")).alias("trailing_sum"),
    )
    return df.join(totals, F.col(row_id) == F.col("_id")).drop("_id")
