"""Streaming jobs: the spend monitor and queries over the card-message topic.

Each job watches a landing folder of Parquet files (the spend log or the
card-message topic as files arrive), with a bounded number of files per
micro-batch, keeps its progress and state in a checkpoint below the
session's checkpoint folder, and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import utc_timestamp
from spendlens.session import job_folder
from spendlens.sources.delimited import LAYOUT, unescaped
from spendlens.sources.sinks import read_keyed, upsert_keyed, write_parquet
from spendlens.sources.tables import CARD_TXNS_SCHEMA, DECLARED, read_table
from spendlens.streaming import card_streams as cs
from spendlens.streaming import spend
from spendlens.streaming.runner import append_changes, has_files, latest_rows, read_result, run_to_table, start_to_table, stop_after

TOPIC = "card-txns"
FILES_PER_BATCH = 2


def watch(spark: SparkSession, landing: str, table: str, per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over the Parquet files arriving in ``landing``, with ``table``'s declared schema."""
    return (spark.readStream.schema(DECLARED[table]).option("maxFilesPerTrigger", per_batch)
            .parquet(landing))


def _run(spark: SparkSession, stream: DataFrame, folder: str, mode: str, keys=()) -> DataFrame:
    target, checkpoint = f"{folder}/result", f"{folder}/checkpoint"
    run_to_table(stream, target, checkpoint, mode, keys)
    return read_result(spark, target, stream, mode, keys)


# Spend monitor ---------------------------------------------------------------

PARSED_COLUMNS = ["partition", "offset", "line", "id", "date", "account_number", "amount", "description", "error"]
WINDOW_KEYS = ["account_number", "window_start"]


def parse_transaction_log(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line typed or rejected with a reason; rejects also written as a side output."""
    folder = job_folder(spark, "parse_transaction_log")
    parsed = spend.parse_log(read_table(spark, root, "txn_log")).select(*PARSED_COLUMNS)
    write_parquet(spend.rejected_lines(parsed), f"{folder}/rejected")
    return parsed


def _window_stream(lines: DataFrame) -> DataFrame:
    distinct = lines.dropDuplicates(["partition", "offset"])
    return spend.account_windows(spend.good_lines(spend.parse_log(distinct)))


def spend_account_windows(spark: SparkSession, landing: str) -> DataFrame:
    """Each account's 10-second windows of arrival time over the watched spend log."""
    folder = job_folder(spark, "spend_account_windows")
    return _run(spark, _window_stream(watch(spark, landing, "txn_log")), folder, "update", WINDOW_KEYS)


def _monitor(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Run the monitor's two queries (rejects side output, window state); return the windows."""
    lines = watch(spark, landing, "txn_log")
    rejects = spend.rejected_lines(spend.parse_log(lines))
    run_to_table(rejects, f"{folder}/rejected", f"{folder}/rejected_checkpoint", "update",
                 ["partition", "offset"])
    run_to_table(_window_stream(lines), f"{folder}/windows", f"{folder}/windows_checkpoint", "update",
                 WINDOW_KEYS)
    return latest_rows(spark, f"{folder}/windows", WINDOW_KEYS)


def spend_account_state(spark: SparkSession, landing: str) -> DataFrame:
    folder = job_folder(spark, "spend_account_state")
    return spend.account_state(_monitor(spark, landing, folder))


def spend_alerts(spark: SparkSession, landing: str, root: str, margin: float = 2000.0) -> DataFrame:
    """Alerts of the spend monitor against the historic profile table in ``root``."""
    folder = job_folder(spark, "spend_alerts")
    state = spend.account_state(_monitor(spark, landing, folder))
    return spend.spend_alerts(state, read_table(spark, root, "account_baseline"), margin)


def spend_flag_large(spark: SparkSession, landing: str, limit: float = 4000.0) -> DataFrame:
    folder = job_folder(spark, "spend_flag_large")
    lines = watch(spark, landing, "txn_log").dropDuplicates(["partition", "offset"])
    return _run(spark, spend.flag_large(spend.good_lines(spend.parse_log(lines)), limit), folder, "append")


def spend_sprees(spark: SparkSession, landing: str, gap: str = spend.SPREE_GAP, least: int = spend.SPREE_LEAST) -> DataFrame:
    """Runs of at least ``least`` transactions of one account, each arriving at most ``gap`` after the one before."""
    folder = job_folder(spark, "spend_sprees")
    lines = watch(spark, landing, "txn_log").dropDuplicates(["partition", "offset"])
    return _run(spark, spend.sprees(spend.good_lines(spend.parse_log(lines)), gap, least), folder, "complete")


def spend_checkpoint_restart(spark: SparkSession, landing: str, stop_after_batches: int = 2) -> DataFrame:
    """Stop the window stream on request part-way, restart from its checkpoint, finish."""
    folder = job_folder(spark, "spend_checkpoint_restart")
    target, checkpoint, marker = f"{folder}/windows", f"{folder}/checkpoint", f"{folder}/stop-request"
    first = start_to_table(_window_stream(watch(spark, landing, "txn_log", per_batch=1)), target, checkpoint,
                           "update", WINDOW_KEYS)
    stop_after(spark, first, stop_after_batches, marker)
    again = _window_stream(watch(spark, landing, "txn_log", per_batch=1))
    run_to_table(again, target, checkpoint, "update", WINDOW_KEYS)
    return spend.account_state(latest_rows(spark, target, WINDOW_KEYS))


def stream_word_count(spark: SparkSession, landing: str) -> DataFrame:
    folder = job_folder(spark, "stream_word_count")
    lines = watch(spark, landing, "txn_log").dropDuplicates(["partition", "offset"])
    counts = spend.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return _run(spark, counts, folder, "update", ["word"])


# Card-message topic ------------------------------------------------------------


def _messages(spark: SparkSession, landing: str, per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return watch(spark, landing, "card_messages", per_batch)


def stream_global_count(spark: SparkSession, landing: str) -> DataFrame:
    folder = job_folder(spark, "stream_global_count")
    return _run(spark, cs.global_count(_messages(spark, landing)), folder, "complete")


def stream_category_count(spark: SparkSession, landing: str) -> DataFrame:
    folder = job_folder(spark, "stream_category_count")
    return _run(spark, cs.category_count(cs.decoded(_messages(spark, landing))), folder, "update", ["category"])


def stream_arrival_sum(spark: SparkSession, landing: str) -> DataFrame:
    folder = job_folder(spark, "stream_arrival_sum")
    return _run(spark, cs.arrival_sum(cs.decoded(_messages(spark, landing))), folder, "update", ["second"])


def stream_tumbling_watermark(spark: SparkSession, landing: str, per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Event-time counts per 5-second window; windows close 10 seconds behind the newest event."""
    folder = job_folder(spark, "stream_tumbling_watermark")
    return _run(spark, cs.tumbling_watermark(cs.decoded(_messages(spark, landing, per_batch))), folder, "append")


def stream_sliding_window(spark: SparkSession, landing: str) -> DataFrame:
    folder = job_folder(spark, "stream_sliding_window")
    firsts = cs.sliding_first_amount(cs.decoded(_messages(spark, landing)))
    return _run(spark, firsts, folder, "update", ["window_start"]).orderBy("window_start")


def stream_holder_join(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Messages joined to the static card-holder table in ``root``."""
    folder = job_folder(spark, "stream_holder_join")
    joined = cs.holder_join(cs.decoded(_messages(spark, landing)), read_table(spark, root, "card_holders"))
    return _run(spark, joined, folder, "append")


def offset_ledger_writer(ledger: str, data: str | None = None):
    """foreachBatch body: write the batch's rows to ``data``, then merge its highest offsets into the ledger table.

    Offsets recorded for rows that were never written would lose these rows on a restart, so the data comes first.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if data:
            append_changes(batch, data, batch_id)
        fresh = cs.batch_offsets(batch)
        stored = read_keyed(spark, ledger) if has_files(spark, ledger) else None
        upsert_keyed(cs.merge_offsets(stored, fresh), ledger, ["partition"], mode="append")
    return write


def message_offset_ledger(spark: SparkSession, landing: str) -> DataFrame:
    """Land the messages of the watched topic folder in a table, and return the highest landed offset per partition."""
    folder = job_folder(spark, "message_offset_ledger")
    ledger = f"{folder}/offsets"
    writer = offset_ledger_writer(ledger, f"{folder}/messages")
    start_to_table(_messages(spark, landing), ledger, f"{folder}/checkpoint", on_batch=writer).awaitTermination()
    if not has_files(spark, ledger):
        return spark.createDataFrame([], "partition int, offset bigint")
    return read_keyed(spark, ledger).select("partition", "offset")


def message_resume_offsets(spark: SparkSession, landing: str, topic: str = TOPIC, partitions: int = 8) -> DataFrame:
    """Where the topic resumes after the messages processed so far: stored offset + 1, or -2 (earliest)."""
    ledger = message_offset_ledger(spark, landing)
    parts = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return cs.resume_positions(ledger, topic, parts)


def stream_file_append(spark: SparkSession, landing: str, per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Watch a folder of card-history files, as ``write_delimited`` writes them with commas; project, rename and append the rows."""
    folder = job_folder(spark, "stream_file_append")
    rows = unescaped(spark.readStream.schema(CARD_TXNS_SCHEMA).options(**LAYOUT, header=True, maxFilesPerTrigger=per_batch).csv(landing))
    projected = rows.select(
        F.col("cc_num").alias("card_number"), F.col("trans_num").alias("transaction_id"),
        utc_timestamp("trans_date", "trans_time").alias("transaction_time"), "category", "merchant",
        F.col("amt").alias("amount"), "is_fraud",
    )
    return _run(spark, projected, folder, "append")
