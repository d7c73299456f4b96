"""Batch jobs over the account ledger.

Each job takes a session and the folder holding the raw tables and
returns its result as a DataFrame.  Jobs that the pipeline persists write
below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import accounts
from spendlens.session import job_folder
from spendlens.sources.files import split_corrupt
from spendlens.sources.sinks import write_json, write_parquet, write_text_lines
from spendlens.sources.tables import read_table


def raw_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger")


def cleaned_ledger(spark: SparkSession, root: str) -> DataFrame:
    return accounts.clean_transactions(raw_ledger(spark, root))


def rolling_average_pipeline(raw: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Clean, add each account's rolling average, write Parquet; bad lines to text.

    ``raw`` may come from a permissive JSON read; its unparsable lines (if
    any) go to ``quarantine`` as raw text and the rest are processed.
    """
    good, bad = split_corrupt(raw)
    if bad is not None:
        write_text_lines(bad, quarantine)
    result = accounts.rolling_average(accounts.clean_transactions(good))
    write_parquet(result.select(*accounts.CLEAN_COLUMNS, "rolling_average"), output)
    return raw.sparkSession.read.parquet(output)


def ledger_rolling_average(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: each kept transaction with the mean of its account's last five amounts."""
    folder = job_folder(spark, "ledger_rolling_average")
    return rolling_average_pipeline(raw_ledger(spark, root), f"{folder}/output", f"{folder}/quarantine")


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_ledger(spark, root)


def account_profile(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_profile(raw_ledger(spark, root))


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_totals(cleaned_ledger(spark, root))


def account_directory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct holder names per account, written as at most five JSON files."""
    folder = job_folder(spark, "account_directory")
    write_json(accounts.account_directory(raw_ledger(spark, root)), f"{folder}/directory", max_files=5)
    return spark.read.schema("full_name string, account_number string").json(f"{folder}/directory")


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return accounts.monthly_activity(cleaned_ledger(spark, root))


def ledger_running_average(spark: SparkSession, root: str) -> DataFrame:
    return accounts.running_average(cleaned_ledger(spark, root))


def account_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    return accounts.event_sequence(cleaned_ledger(spark, root))


def ledger_sliding_mean(spark: SparkSession, root: str) -> DataFrame:
    return accounts.sliding_mean(cleaned_ledger(spark, root), size=3)


def account_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return accounts.time_bucket_counts(cleaned_ledger(spark, root))


def baseline_refresh_upsert(spark: SparkSession, root: str) -> DataFrame:
    """New historic averages from the cleaned ledger merged into the baseline by account."""
    from spendlens.sources.sinks import read_keyed, upsert_keyed

    folder = job_folder(spark, "baseline_refresh")
    target = f"{folder}/account_baseline"
    baseline = read_table(spark, root, "account_baseline")
    upsert_keyed(baseline, target, ["account_number"], mode="overwrite")
    averages = cleaned_ledger(spark, root).where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        F.avg("amount").alias("fresh"))
    # An account without amounts keeps its stored average, or enters with none.
    fresh = averages.join(baseline, "account_number", "left").select(
        "account_number", F.coalesce("fresh", "average_transaction").alias("average_transaction"))
    upsert_keyed(fresh, target, ["account_number"], mode="append")
    return read_keyed(spark, target)


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Balances of all accounts totalled per category of the account table.

    An account without a stored opening balance opens at zero.  Accounts that only the ledger knows, or whose
    category is missing, are totalled as ``unknown``; accounts without entries keep their opening balance.
    """
    tx = cleaned_ledger(spark, root).where(F.col("account_number").isNotNull())
    known = read_table(spark, root, "bank_accounts").select("account_number", "category", "opening_balance")
    accts = known.join(tx.select("account_number").distinct(), "account_number", "full").select(
        "account_number", F.coalesce("category", F.lit("unknown")).alias("category"), F.col("opening_balance").alias("opening"))
    return accounts.ledger_totals(accts, tx.select("account_number", F.coalesce("amount", F.lit(0.0)).alias("amount")))
