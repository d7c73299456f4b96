"""Card-transaction operators: enrichment, summaries and holder cleanup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import (age_years, capitalize_pieces, haversine_km, title_case,
                                         utc_timestamp)
from spendlens.operators import sequence as seq

SCORED_COLUMNS = ["cc_num", "trans_time", "trans_num", "category", "merchant", "amt", "merch_lat",
                  "merch_long", "distance", "age", "is_fraud"]


def with_trans_time(tx: DataFrame) -> DataFrame:
    """Replace the date and time text of card history by one UTC instant ``trans_time``."""
    return tx.withColumn("trans_time", utc_timestamp("trans_date", "trans_time"))


def enrich(tx: DataFrame, holders: DataFrame, as_of: str = "2026-04-01") -> DataFrame:
    """Join transactions to their card holders; add age and home-to-merchant distance.

    Inner join on the card number: unknown cards drop out.  The holder table
    grows with the business, so the join strategy is left to Spark: it
    broadcasts the holders while they fit under the broadcast threshold and
    otherwise sort-merges, with adaptive skew splitting for the hot card.
    Works the same on a batch or a streaming ``tx``.
    """
    home = holders.select(
        F.col("cc_num").alias("_h_cc"), F.col("lat").alias("_h_lat"), F.col("long").alias("_h_long"),
        F.col("dob").alias("_h_dob"),
    )
    joined = tx.join(home, tx["cc_num"] == home["_h_cc"])
    return joined.withColumn(
        "distance", F.round(haversine_km("_h_lat", "_h_long", "merch_lat", "merch_long"), 2)
    ).withColumn("age", age_years("_h_dob", as_of)).drop("_h_cc", "_h_lat", "_h_long", "_h_dob")


def rule_predictions(tx: DataFrame, limit: float = 300.0) -> DataFrame:
    """A fixed stand-in rule: predict fraud when the amount exceeds ``limit``."""
    return tx.where(F.col("amt").isNotNull()).withColumn(
        "prediction", F.when(F.col("amt") > limit, 1.0).otherwise(0.0)
    )


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Frequency table; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_per_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact distinct values of ``value`` per ``key``, null counted as one value.

    Two aggregations (distinct pairs, then counts) instead of a per-key set,
    so a hot key is pre-aggregated on every map task.
    """
    return df.select(key, value).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))


def first_per_group(df: DataFrame, key: str, order: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Values of each group's first row by ``order`` (nulls kept, not skipped)."""
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(n) for n, c in values.items()]))
    return df.groupBy(key).agg(first.alias("_f")).select(key, *[F.col(f"_f.{n}").alias(n) for n in values])


def top_k_by_sum(df: DataFrame, key: str, value: str, k: int, total: str) -> DataFrame:
    """The ``k`` keys with the largest sums, ties by key ascending, ranked 1..k."""
    sums = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key).agg(
        F.sum(value).alias(total)
    )
    top = sums.orderBy(F.col(total).desc(), F.col(key).asc()).limit(k)
    # At most k rows remain, so the ranking window is bounded by k.
    rank = F.row_number().over(Window.orderBy(F.col(total).desc(), F.col(key).asc()))
    return top.select(rank.alias("rank"), key, total)


def category_sets(tx: DataFrame, marker: str = "travel") -> DataFrame:
    """Per card: distinct categories (descending), their number, and whether ``marker`` is among them."""
    return (
        tx.groupBy("cc_num")
        .agg(F.sort_array(F.collect_set("category"), asc=False).alias("categories"))
        .select(
            "cc_num", "categories", F.size("categories").alias("category_count"),
            F.array_contains("categories", marker).alias("has_travel"),
        )
    )


def frequency_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Index values most frequent first (ties by value ascending), nulls left out.

    One row per distinct value comes out of the count, so the ranking
    window is bounded by the number of categories.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col(col).asc()))
    return counts.select(col, (rank - 1).cast("double").alias(out))


def dictionary_codes(df: DataFrame, col: str, dictionary: Sequence[str], out: str = "code") -> DataFrame:
    """Codes from a caller-supplied dictionary; unknown values and null get ``len(dictionary)``."""
    lookup = F.create_map(*[x for i, v in enumerate(dictionary) for x in (F.lit(v), F.lit(float(i)))])
    return df.select(col).distinct().withColumn(
        out, F.coalesce(F.when(F.col(col).isNotNull(), lookup[F.col(col)]), F.lit(float(len(dictionary))))
    )


def normalize_holders(holders: DataFrame) -> DataFrame:
    """Title-case names, name key, street number and job with raised initials."""
    return holders.select(
        "cc_num",
        F.concat(title_case("first"), F.lit(" "), title_case("last")).alias("full_name"),
        F.lower(F.trim("first")).alias("name_key"),
        F.get(F.split("street", " "), 0).alias("street_number"),
        capitalize_pieces("job").alias("job_caps"),
    )


def filter_holders(holders: DataFrame, word: str, states: Sequence[str]) -> DataFrame:
    """Holders whose job mentions ``word`` (case-folded) or whose state is listed."""
    job_hit = F.lower("job").contains(word.lower())
    state_hit = F.col("state").isin(list(states))
    return holders.where(F.coalesce(job_hit, F.lit(False)) | F.coalesce(state_hit, F.lit(False))).select(
        "cc_num", "job", "state"
    )


def exposed_cards(tx: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: its cards, and those that suffered their first fraud within ``days`` after a genuine purchase there.

    A merchant where card data is stolen shows a high share.  Each transaction meets one row at most, its card's
    first fraud, and is reduced to (merchant, card) before anything is counted, so neither a busy card nor a
    busy merchant is gathered or paired with itself.
    """
    first_fraud = tx.where(F.col("is_fraud") == 1).groupBy("cc_num").agg(F.min("unix_time").alias("fraud_time"))
    before = F.col("fraud_time") - F.col("unix_time")
    exposed = (F.col("is_fraud") == 0) & (before > 0) & (before <= days * 86_400)
    cards = tx.where(F.col("merchant").isNotNull()).select("merchant", "cc_num", "unix_time", "is_fraud").join(
        first_fraud, "cc_num", "left").groupBy("merchant", "cc_num").agg(F.max(F.coalesce(exposed, F.lit(False)).cast("int")).alias("exposed"))
    return cards.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("card_count"), F.sum("exposed").alias("exposed_count"),
    ).withColumn("exposed_share", F.col("exposed_count") / F.col("card_count"))


def distance_outliers(tx: DataFrame, holders: DataFrame, factor: float = 3.0) -> DataFrame:
    """Transactions more than ``factor`` times as far from home as the median of all the card's transactions.

    The median is exact.  All distances are sorted once by card, in segments of similar size; a card's place in
    that order tells which one or two rows hold its median, so the rows of a busy card stay spread over many tasks.
    """
    home = holders.select("cc_num", F.col("lat").alias("_lat"), F.col("long").alias("_long"))
    distance = haversine_km("_lat", "_long", "merch_lat", "merch_long")
    rows = tx.distinct().join(home, "cc_num").select("cc_num", "trans_num", "is_fraud", distance.alias("distance"))
    placed = seq.with_global_position(rows.where(F.col("distance").isNotNull()), ["cc_num", "distance", "trans_num"])
    spans = placed.groupBy("cc_num").agg(F.min(seq.POS).alias("_first"), F.max(seq.POS).alias("_last"))
    both = F.col("_first") + F.col("_last")
    middle = spans.select("cc_num", F.explode(F.array(F.floor(both / 2), F.ceil(both / 2))).alias(seq.POS))
    medians = placed.join(middle, ["cc_num", seq.POS]).groupBy("cc_num").agg(F.avg("distance").alias("median_distance"))
    return placed.join(medians, "cc_num").where(F.col("distance") > factor * F.col("median_distance")).select(
        "cc_num", "trans_num", "distance", "median_distance", "is_fraud")


def history_before(alerts: DataFrame, history: DataFrame, most: int = 5) -> DataFrame:
    """For every alert (partition, offset, cc_num, alert_amt, at), the card's ``most`` latest transactions before it.

    All rows get a place in one order by card and time, so an alert knows the numbers of the transactions it needs
    and joins just these: a card with very many transactions is neither gathered nor paired with all its alerts.
    """
    known = history.where(F.col("cc_num").isNotNull()).select(
        "cc_num", F.col("unix_time").alias("at"), F.lit(1).alias("stored"), "trans_num", F.struct("trans_num", "unix_time", "merchant", "amt", "is_fraud").alias("row"))
    asked = alerts.where("cc_num is not null and at is not null").withColumn("stored", F.lit(0))
    # Of transactions at the same time the one with the smaller number counts as later; alerts precede all of their time.
    order = [F.col("cc_num"), F.col("at"), F.col("stored"), F.col("trans_num").desc(), F.col("partition"), F.col("offset")]
    placed = seq.cumulative_sums(known.unionByName(asked, allowMissingColumns=True), order, ["stored"])
    numbered = placed.where("stored = 1").select("cc_num", F.col("cum_stored").alias("number"), "row")
    wanted = placed.where("stored = 0").select(
        "partition", "offset", "cc_num", "alert_amt", "cum_stored", F.explode(F.sequence(F.lit(1), F.lit(most))).alias("position"))
    return wanted.withColumn("number", F.col("cum_stored") - F.col("position") + 1).join(numbered, ["cc_num", "number"]).select(
        "partition", "offset", "position", "cc_num", "alert_amt", "row.*")
