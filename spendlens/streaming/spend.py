"""Spend monitoring over the raw spend log.

The log carries one comma-separated line per transaction
(``id,MM/dd/yyyy,account_number,amount,description``).  Lines are parsed
into typed rows or rejected with a reason; good rows feed per-account
tumbling windows of arrival time, a running per-account state, and alerts
against each account's historic average.

State design: the stream keeps one aggregate per (account, window) in the
checkpointed state store (partially aggregated on the map side, so a hot
account is combined before the shuffle), and writes the changed windows to
a per-batch change log.  The per-account state (lifetime totals and the
latest window) is an aggregate over the windows' latest rows, which makes
it independent of how rows fall into micro-batches and of their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import parse_padded_us_date

# A plain decimal amount, optionally signed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
WINDOW = "10 seconds"
SPREE_GAP = "60 seconds"
SPREE_LEAST = 3


def _valid_id(text: Column) -> Column:
    return text.rlike("^[0-9]+$") & text.try_cast("long").isNotNull()


def parse_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed columns and a rejection reason for every raw line (batch or stream).

    Trailing commas are removed, then the line must hold exactly five
    fields.  The first failing check names the error: ``field_count``,
    ``bad_id``, ``bad_date``, ``bad_amount``.  Rejected lines keep their
    raw text and, when the first field is a valid id, that id.
    """
    parts = F.split(F.regexp_replace(F.col(line), ",+$", ""), ",", -1)
    id_text, date_text, amount_text = parts[0], F.get(parts, 1), F.get(parts, 3)
    id_ok = _valid_id(id_text)
    date = parse_padded_us_date(date_text)
    amount = F.when(amount_text.rlike(DECIMAL_PATTERN), amount_text.try_cast("double"))
    error = (
        F.when(F.col(line).isNull() | (F.size(parts) != 5), F.lit("field_count"))
        .when(~id_ok, F.lit("bad_id"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    good = error.isNull()
    return lines.select(
        "partition", "offset", line,
        F.when(id_ok & (F.size(parts) >= 1), id_text.try_cast("long")).alias("id"),
        F.when(good, date).alias("date"),
        F.when(good, F.get(parts, 2)).alias("account_number"),
        F.when(good, amount).alias("amount"),
        F.when(good, F.get(parts, 4)).alias("description"),
        error.alias("error"),
        *[c for c in lines.columns if c not in ("partition", "offset", line)],
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("partition", "offset", "line", "id", "error")


def account_windows(good: DataFrame, size: str = WINDOW) -> DataFrame:
    """Sum, count and mean per account and tumbling window of arrival time."""
    return (
        good.groupBy("account_number", F.window("arrival", size).alias("w"))
        .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("txn_count"))
        .select(
            "account_number",
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "amount_sum", "txn_count", (F.col("amount_sum") / F.col("txn_count")).alias("amount_mean"),
        )
    )


def account_state(windows: DataFrame) -> DataFrame:
    """Lifetime totals and the latest window's mean per account, from window aggregates."""
    return windows.groupBy("account_number").agg(
        F.sum("amount_sum").alias("total_amount"),
        F.sum("txn_count").alias("txn_count"),
        F.max("window_start").alias("last_window_start"),
        F.max_by("amount_mean", "window_start").alias("last_window_mean"),
    ).select(
        "account_number", "total_amount", "txn_count",
        (F.col("total_amount") / F.col("txn_count")).alias("mean_amount"),
        "last_window_start", "last_window_mean",
    )


def spend_alerts(state: DataFrame, baseline: DataFrame, margin: float = 2000.0) -> DataFrame:
    """Accounts whose lifetime or latest-window mean exceeds the historic mean by more than ``margin``."""
    joined = state.join(baseline, "account_number").where(F.col("average_transaction").isNotNull())
    lifetime = (F.col("mean_amount") - F.col("average_transaction")) > margin
    window = (F.col("last_window_mean") - F.col("average_transaction")) > margin
    return joined.where(lifetime | window).select(
        "account_number", F.col("average_transaction").alias("historic_average"), "mean_amount",
        "last_window_mean", F.coalesce(lifetime, F.lit(False)).alias("lifetime_alert"),
        F.coalesce(window, F.lit(False)).alias("window_alert"),
    )


def sprees(good: DataFrame, gap: str = SPREE_GAP, least: int = SPREE_LEAST) -> DataFrame:
    """Each account's runs of at least ``least`` transactions that follow one another within ``gap``.

    Session windows grow and merge in the state store as lines arrive, so a late line may join two runs that
    looked separate.  A session window ends ``gap`` after its last line.
    """
    return good.groupBy("account_number", F.session_window("arrival", gap)).agg(
        F.min("arrival").alias("spree_start"), F.max("arrival").alias("spree_end"),
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
    ).where(F.col("txn_count") >= least).drop("session_window")


def flag_large(good: DataFrame, limit: float = 4000.0) -> DataFrame:
    """Single transactions strictly above ``limit``."""
    return good.where(F.col("amount") > limit).select("partition", "offset", "id", "account_number", "amount")


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Space-separated words of each line, empty pieces dropped."""
    return lines.select(F.explode(F.split(F.col(line), " ", -1)).alias("word")).where(F.col("word") != "")
