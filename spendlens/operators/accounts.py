"""Account analytics over the raw nested ledger.

The ledger arrives as nested records (an ``account`` struct per row).  The
cleaning rule drops empty rows, labels missing descriptions ``Unknown`` and
drops zero amounts that carry a real description; windows and profiles are
computed on the result (profiles also on the raw rows).

Windows that follow each account in time run on globally ordered segments
(``spendlens.operators.sequence``), so a hot account spreads over many
tasks; per-account aggregates use Spark's partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import full_name, parse_us_date
from spendlens.operators import sequence as seq

UNKNOWN = "Unknown"
CLEAN_COLUMNS = ["id", "account_number", "first_name", "last_name", "date", "amount", "description"]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Flatten and type the raw ledger, applying the keep-or-drop rule.

    Steps, in order: drop rows with every column null; a null description
    becomes ``Unknown``; keep ``amount <> 0 OR description = 'Unknown'``
    (SQL null logic, so a null amount survives only as ``Unknown``).
    """
    kept = (
        raw.na.drop(how="all")
        .na.fill({"description": UNKNOWN})
        .where((F.col("amount") != 0) | (F.col("description") == UNKNOWN))
    )
    return kept.select(
        F.col("id"),
        F.col("account.number").alias("account_number"),
        F.col("account.first_name").alias("first_name"),
        F.col("account.last_name").alias("last_name"),
        parse_us_date("date").alias("date"),
        F.col("amount"),
        F.col("description"),
    )


def _account_order():
    return [F.col("account_number").asc_nulls_first(), F.col("date").asc_nulls_first(), F.col("id").asc_nulls_first()]


def rolling_average(tx: DataFrame, preceding: int = 4, out: str = "rolling_average") -> DataFrame:
    """Mean of the current and up to ``preceding`` earlier amounts per account.

    Order inside an account is (date nulls first, id).  Null amounts are
    skipped; the mean is null when every amount in the frame is null.
    """
    indexed = seq.with_global_position(tx, _account_order())
    framed = seq.with_halo(indexed, before=preceding, after=0)
    w = Window.partitionBy(seq.HOME, "account_number").orderBy(seq.POS).rowsBetween(-preceding, 0)
    return seq.home_rows(framed.withColumn(out, F.avg("amount").over(w))).drop(seq.POS)


def event_sequence(tx: DataFrame) -> DataFrame:
    """Position, previous and next amount, and first description per account."""
    indexed = seq.with_global_position(tx, _account_order())
    framed = seq.with_halo(indexed, before=1, after=1)
    w = Window.partitionBy(seq.HOME, "account_number").orderBy(seq.POS)
    stepped = seq.home_rows(
        framed.withColumn("previous_amount", F.lag("amount", 1).over(w))
        .withColumn("next_amount", F.lead("amount", 1).over(w))
    )
    # One row per account (partially aggregated); AQE splits the join if a
    # hot account skews it.
    firsts = stepped.groupBy("account_number").agg(
        F.min(seq.POS).alias("_first_pos"),
        F.min_by("description", seq.POS).alias("first_description"),
    )
    return (
        stepped.join(firsts, stepped["account_number"].eqNullSafe(firsts["account_number"]))
        .drop(firsts["account_number"])
        .withColumn("position", (F.col(seq.POS) - F.col("_first_pos") + 1).cast("int"))
        .select("id", "account_number", "date", "amount", "position", "previous_amount", "next_amount",
                "first_description")
    )


def running_average(tx: DataFrame) -> DataFrame:
    """Cumulative mean per account over dates; rows on one date share the value.

    Amounts are first summed per (account, date), so the ordered window
    runs over at most one row per account and day, not over raw rows.
    """
    daily = tx.groupBy("account_number", "date").agg(
        F.sum("amount").alias("_s"), F.count("amount").alias("_c")
    )
    w = Window.partitionBy("account_number").orderBy(F.col("date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative = daily.select(
        F.col("account_number").alias("_acct"), F.col("date").alias("_date"),
        (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("running_average"),
    )
    on = F.col("account_number").eqNullSafe(F.col("_acct")) & F.col("date").eqNullSafe(F.col("_date"))
    return tx.join(cumulative, on).select("id", "account_number", "date", "amount", "running_average")


def sliding_mean(tx: DataFrame, size: int = 3) -> DataFrame:
    """Mean amount of every full run of ``size`` consecutive rows in one global order."""
    dated = tx.where(F.col("date").isNotNull()).select("date", "id", "amount")
    indexed = seq.with_global_position(dated, [F.col("date").asc(), F.col("id").asc_nulls_first()])
    total = indexed.agg(F.count(F.lit(1)).alias("_total"))
    framed = seq.with_halo(indexed, before=0, after=size - 1)
    w = Window.partitionBy(seq.HOME).orderBy(seq.POS).rowsBetween(0, size - 1)
    means = seq.home_rows(framed.withColumn("mean_amount", F.avg("amount").over(w)))
    return (
        means.crossJoin(F.broadcast(total))
        .where(F.col(seq.POS) + size <= F.col("_total"))
        .select(
            (F.col(seq.POS) + 1).alias("start_position"),
            (F.col(seq.POS) + size).alias("end_position"),
            "mean_amount",
        )
    )


def account_profile(raw: DataFrame) -> DataFrame:
    """Per-account statistics on the uncleaned ledger (repeats included)."""
    return raw.groupBy(F.col("account.number").alias("account_number")).agg(
        F.avg("amount").alias("average_transaction"),
        F.sum("amount").alias("total_transactions"),
        F.count("amount").alias("number_of_transactions"),
        F.max("amount").alias("max_transaction"),
        F.min("amount").alias("min_transaction"),
        F.stddev_samp("amount").alias("stddev_amount"),
        F.collect_set("description").alias("_descs"),
    ).withColumn("unique_descriptions", F.array_sort("_descs")).drop("_descs")


def account_totals(tx: DataFrame) -> DataFrame:
    """Mean, sum, row count and maximum of cleaned amounts per account."""
    return tx.groupBy("account_number").agg(
        F.avg("amount").alias("mean_amount"),
        F.sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("amount").alias("max_amount"),
    )


def account_directory(raw: DataFrame) -> DataFrame:
    """Distinct (holder full name, account number) pairs of rows with an account."""
    return (
        raw.where(F.col("account").isNotNull())
        .select(
            full_name("account.first_name", "account.last_name").alias("full_name"),
            F.col("account.number").alias("account_number"),
        )
        .distinct()
    )


def monthly_activity(tx: DataFrame) -> DataFrame:
    """Total amount and first-to-last-day span per account and calendar month."""
    return (
        tx.where(F.col("date").isNotNull())
        .groupBy("account_number", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum("amount").alias("total_amount"),
            F.datediff(F.max("date"), F.min("date")).alias("active_span_days"),
        )
    )


def time_bucket_counts(tx: DataFrame, size: str = "30 days", offset: str = "15 minutes") -> DataFrame:
    """Row counts per account in epoch-aligned half-open buckets of ``size``."""
    ts = F.to_timestamp(F.col("date"))
    bucket = F.window(ts, size, size, offset)
    return (
        tx.where(F.col("date").isNotNull())
        .groupBy("account_number", bucket.alias("b"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "account_number",
            F.col("b.start").alias("bucket_start"),
            F.col("b.end").alias("bucket_end"),
            "row_count",
        )
    )


def ledger_totals(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Balance per account (opening + inflows - outflows), totalled per account category.

    ``accounts``: account_number, category, opening.  ``entries``:
    account_number, amount (positive credits the account, negative debits
    it).  Entries are summed per account first (partially aggregated), so
    the join back to the accounts is one row per account.
    """
    flows = entries.groupBy("account_number").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(0.0)).alias("inflows"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0.0)).alias("outflows"),
        F.count(F.lit(1)).alias("entries"),
    )
    balances = accounts.join(flows, "account_number", "left").select(
        "account_number", "category",
        (F.coalesce("opening", F.lit(0.0)) + F.coalesce("inflows", F.lit(0.0)) - F.coalesce("outflows", F.lit(0.0)))
        .alias("balance"),
        F.coalesce("inflows", F.lit(0.0)).alias("inflows"), F.coalesce("outflows", F.lit(0.0)).alias("outflows"),
        F.coalesce("entries", F.lit(0)).alias("entries"),
    )
    return balances.groupBy("category").agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("entries").alias("entry_count"),
        F.sum("balance").alias("total_balance"), F.sum("inflows").alias("total_inflows"),
        F.sum("outflows").alias("total_outflows"),
    )
