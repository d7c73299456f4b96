"""Streaming jobs: a bounded replay must end with the expected-result SQL's rows."""

import pytest
from pyspark.sql import functions as F

from spendlens.plans import stream_jobs as jobs
from spendlens.plans import stream_sql as sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir, landing

def _log(spark, root, files=4):
    return landing(spark, root, "txn_log", "arrival", files)


def _topic(spark, root, where=None):
    return landing(spark, root, "card_messages", "timestamp", where=where)


CASES = [
    ("parse_transaction_log", lambda s, r: jobs.parse_transaction_log(s, r), sql.PARSE_TRANSACTION_LOG_SQL),
    ("spend_account_windows", lambda s, r: jobs.spend_account_windows(s, _log(s, r)), sql.SPEND_ACCOUNT_WINDOWS_SQL),
    ("spend_account_state", lambda s, r: jobs.spend_account_state(s, _log(s, r)), sql.SPEND_ACCOUNT_STATE_SQL),
    ("spend_alerts", lambda s, r: jobs.spend_alerts(s, _log(s, r), r), sql.SPEND_ALERTS_SQL),
    ("spend_flag_large", lambda s, r: jobs.spend_flag_large(s, _log(s, r)), sql.SPEND_FLAG_LARGE_SQL),
    ("spend_sprees", lambda s, r: jobs.spend_sprees(s, _log(s, r)), sql.SPEND_SPREES_SQL),
    ("spend_checkpoint_restart", lambda s, r: jobs.spend_checkpoint_restart(s, _log(s, r, files=6)),
     sql.SPEND_ACCOUNT_STATE_SQL),
    ("stream_word_count", lambda s, r: jobs.stream_word_count(s, _log(s, r)), sql.STREAM_WORD_COUNT_SQL),
    ("stream_global_count", lambda s, r: jobs.stream_global_count(s, _topic(s, r)), sql.STREAM_GLOBAL_COUNT_SQL),
    ("stream_category_count", lambda s, r: jobs.stream_category_count(s, _topic(s, r)),
     sql.STREAM_CATEGORY_COUNT_SQL),
    ("stream_arrival_sum", lambda s, r: jobs.stream_arrival_sum(s, _topic(s, r)), sql.STREAM_ARRIVAL_SUM_SQL),
    ("stream_sliding_window", lambda s, r: jobs.stream_sliding_window(s, _topic(s, r)),
     sql.STREAM_SLIDING_WINDOW_SQL),
    ("stream_holder_join", lambda s, r: jobs.stream_holder_join(s, _topic(s, r), r), sql.STREAM_HOLDER_JOIN_SQL),
    ("message_offset_ledger", lambda s, r: jobs.message_offset_ledger(s, _topic(s, r)),
     sql.MESSAGE_OFFSET_LEDGER_SQL),
    ("message_resume_offsets",
     lambda s, r: jobs.message_resume_offsets(s, _topic(s, r, "timestamp < timestamp'2026-02-15 00:00:00'")),
     sql.MESSAGE_RESUME_OFFSETS_SQL),
    ("stream_file_append",
     lambda s, r: jobs.stream_file_append(s, landing(s, r, "card_txns", "unix_time", files=5, fmt="csv")),
     sql.STREAM_FILE_APPEND_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, job, query):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(job(spark, root), duck(root), query, tol=1e-7)


def test_parse_rejects_with_reasons(spark):
    from spendlens.streaming.spend import parse_log

    # Made-up spend-log lines covering each rejection reason.
    lines = spark.createDataFrame(
        [(0, 1, "12,01/05/2026,111-AAA-222,10.50,Coffee"),
         (0, 2, "13,01/05/2026,111-AAA-222,10.50,Coffee,"),
         (0, 3, "14,01/05/2026,111-AAA-222,10.50"),
         (0, 4, "x1,01/05/2026,111-AAA-222,10.50,Coffee"),
         (0, 5, "15,2026-01-05,111-AAA-222,10.50,Coffee"),
         (0, 6, "16,01/05/2026,111-AAA-222,ten,Coffee"),
         (0, 7, ""),
         (0, 8, "17,02/30/2026,111-AAA-222,1.0,Coffee"),
         (0, 9, "18,01/05/2026,111-AAA-222,1.0,Coffee, with comma")],
        "partition int, offset long, line string",
    )
    got = {r["offset"]: (r["error"], r["id"]) for r in parse_log(lines).collect()}
    assert got == {1: (None, 12), 2: (None, 13), 3: ("field_count", 14), 4: ("bad_id", None),
                   5: ("bad_date", 15), 6: ("bad_amount", 16), 7: ("field_count", None),
                   8: ("bad_date", 17), 9: ("field_count", 18)}


def test_tumbling_watermark_counts_every_message_once_when_in_order(spark):
    root = f"{data_dir()}/odd"
    out = jobs.stream_tumbling_watermark(spark, _topic(spark, root))
    assert out.where(F.col("txn_count") < 1).count() == 0
    assert out.groupBy("window_start", "category").count().where("count > 1").count() == 0


def test_rows_behind_the_watermark_are_dropped(spark):
    from spendlens.session import job_folder

    # Made-up messages, a file for each batch: the fourth holds one late row for a closed window and one for an open one.
    folder = f"{job_folder(spark, 'late-messages')}/topic"
    arrivals = [["10:00:01", "10:00:02"], ["10:01:00"], ["10:01:01"], ["10:00:03", "10:00:56"], ["10:05:00"], ["10:06:00"]]
    offset = 0
    for second, times in enumerate(arrivals):
        rows = [(0, offset + k, f'{{"cc_num":"1","trans_num":"t{offset + k}","trans_time":"2026-01-05 {t}","category":"food","amt":"1.5"}}')
                for k, t in enumerate(times)]
        offset += len(times)
        made = spark.createDataFrame(rows, "partition int, offset long, value string")
        made.withColumn("timestamp", F.timestamp_seconds(F.lit(second))).coalesce(1).write.mode("append").parquet(folder)
    counts = {r["window_start"].strftime("%H:%M:%S"): r["txn_count"] for r in jobs.stream_tumbling_watermark(spark, folder, per_batch=1).collect()}
    assert counts["10:00:00"] == 2 and counts["10:00:55"] == 1 and counts["10:01:00"] == 2


def test_watched_files_keep_every_value(spark):
    from spendlens.session import job_folder
    from spendlens.sources.replay import publish_files
    from spendlens.sources.tables import CARD_TXNS_SCHEMA

    # Made-up merchants with everything that delimited text could change.
    odd = ["", " a ", "a,b", 'a"b"', '"', "a\nb", "a\r\nb", "\\N", "\\n", "\\\\n\\", None, "#x", "\t", '\\"']
    rows = spark.createDataFrame([(str(k), m) for k, m in enumerate(odd)], "trans_num string, merchant string")
    full = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CARD_TXNS_SCHEMA))
    folder = publish_files(full, f"{job_folder(spark, 'odd-merchants')}/files", files=2, fmt="csv")
    got = {int(r["transaction_id"]): r["merchant"] for r in jobs.stream_file_append(spark, folder).collect()}
    assert [got[k] for k in range(len(odd))] == odd


def test_larger_tables_are_published_in_more_files(spark, scratch, monkeypatch):
    from spendlens.sources import replay

    monkeypatch.setattr(replay, "ROWS_PER_FILE", 100)
    folder = replay.publish_files(spark.range(1000), f"{scratch}/many-files", files=2, order=["id"])
    sizes = [r["count"] for r in spark.read.parquet(folder).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) >= 8 and max(sizes) < 250


def test_change_log_compaction_keeps_the_latest_rows(spark, scratch):
    from spendlens.streaming.runner import append_changes, compact_changes, latest_rows

    target = f"{scratch}/changes"
    # Made-up aggregate updates over three micro-batches; key "b" changes twice, "c" appears late.
    batches = [[("a", 1), ("b", 1)], [("b", 2)], [("c", 5)]]
    for batch_id, rows in enumerate(batches[:2]):
        append_changes(spark.createDataFrame(rows, "k string, v long"), target, batch_id)
    assert compact_changes(spark, target, ["k"]) == 1
    append_changes(spark.createDataFrame(batches[2], "k string, v long"), target, 2)
    append_changes(spark.createDataFrame([("a", 9)], "k string, v long"), target, 3)
    got = {r["k"]: r["v"] for r in latest_rows(spark, target, ["k"]).collect()}
    assert got == {"a": 9, "b": 2, "c": 5}


@pytest.mark.parametrize("files", [1, 3])
def test_sprees_end_after_a_gap_of_more_than_a_minute(spark, scratch, files):
    from spendlens.session import job_folder

    # Made-up log: B's third line is exactly 60 seconds late, C's a microsecond more; D's middle line arrives last.
    at = {"B": [0, 60_000_000, 120_000_000], "C": [0, 60_000_000, 120_000_001], "D": [0, 100_000_000, 50_000_000], "E": [5, 5, 5]}
    rows = [(0, 10 * a + k, base, f"{k + 1},01/05/2026,{name},1.5,x") for a, (name, times) in enumerate(at.items()) for k, base in enumerate(times)]
    lines = spark.createDataFrame(rows + rows[:2], "partition int, offset long, micros long, line string").select(
        "partition", "offset", F.timestamp_micros("micros").alias("arrival"), "line")
    folder = f"{job_folder(spark, 'spree-log')}/log"
    for k in range(files):
        lines.where(F.col("offset") % files == k).coalesce(1).write.mode("append").parquet(folder)
    found = {r["account_number"]: (r["txn_count"], r["total_amount"], (r["spree_end"] - r["spree_start"]).total_seconds())
             for r in jobs.spend_sprees(spark, folder).collect()}
    assert found == {"B": (3, 4.5, 120.0), "D": (3, 4.5, 100.0), "E": (3, 4.5, 0.0)}
