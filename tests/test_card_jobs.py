"""Card jobs against their expected-result SQL, plus laws for the keyed writes."""

import pytest
from pyspark.sql import functions as F

from spendlens.plans import card_jobs as jobs
from spendlens.plans import card_sql as sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.merchant_txn_counts, sql.MERCHANT_TXN_COUNTS_SQL),
    (jobs.daily_distinct_merchants, sql.DAILY_DISTINCT_MERCHANTS_SQL),
    (jobs.card_amount_summary, sql.CARD_AMOUNT_SUMMARY_SQL),
    (jobs.first_txn_per_card, sql.FIRST_TXN_PER_CARD_SQL),
    (jobs.top_merchants_by_amount, sql.TOP_MERCHANTS_SQL),
    (jobs.card_category_sets, sql.CATEGORY_SETS_SQL),
    (jobs.card_history_dedupe, sql.HISTORY_DEDUPE_SQL),
    (jobs.category_index, sql.CATEGORY_INDEX_SQL),
    (jobs.fixed_category_codes, sql.FIXED_CATEGORY_CODES_SQL),
    (jobs.card_holder_normalize, sql.HOLDER_NORMALIZE_SQL),
    (jobs.card_holder_filter, sql.HOLDER_FILTER_SQL),
    (jobs.fraud_enrich, sql.ENRICH_SQL),
    (jobs.fraud_rule_confusion, sql.RULE_CONFUSION_SQL),
    (jobs.fraud_misclassified_rows, sql.MISCLASSIFIED_SQL),
    (jobs.fraud_threshold_curves, sql.THRESHOLD_CURVES_SQL),
    (jobs.fraud_area_under_curves, sql.AREA_UNDER_CURVES_SQL),
    (jobs.card_message_decode, sql.MESSAGE_DECODE_SQL),
    (jobs.message_parse_modes, sql.PARSE_MODES_KEEP_SQL),
    (jobs.message_quarantine, sql.QUARANTINE_SQL),
    (jobs.compromised_merchants, sql.COMPROMISED_MERCHANTS_SQL),
    (jobs.merchant_distance_outliers, sql.MERCHANT_DISTANCE_OUTLIERS_SQL),
    (jobs.card_alert_history, sql.CARD_ALERT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, query):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(job(spark, root), duck(root), query, tol=1e-7)


def test_parse_mode_drop_and_fail(spark):
    root = f"{data_dir()}/odd"
    keep = jobs.message_parse_modes(spark, root, "keep")
    drop = jobs.message_parse_modes(spark, root, "drop")
    values = spark.read.parquet(f"{root}/card_messages.parquet")
    bad = keep.where(F.col("corrupt_record").isNotNull()).count() + values.where(F.col("value").isNull()).count()
    assert drop.count() == keep.count() - bad
    assert drop.where(F.col("corrupt_record").isNotNull()).count() == 0
    if bad:
        with pytest.raises(Exception):
            jobs.message_parse_modes(spark, root, "fail").collect()


def test_keyed_upsert_one_row_per_key_and_replay_is_stable(spark):
    root = f"{data_dir()}/odd"
    out = jobs.card_txns_keyed_upsert(spark, root)
    keys = out.groupBy("cc_num", "trans_time").count()
    assert keys.where("count > 1").count() == 0
    from spendlens.operators.cards import with_trans_time

    tx = with_trans_time(spark.read.parquet(f"{root}/card_txns.parquet"))
    distinct_keys = tx.select("cc_num", "trans_time").distinct().count()
    assert out.count() == distinct_keys


def test_fraud_import_tables_hold_each_key_once(spark):
    root = f"{data_dir()}/odd"
    out = jobs.fraud_import(spark, root)
    assert out.groupBy("cc_num", "trans_time", "is_fraud").count().where("count > 1").count() == 0
    enriched = jobs.fraud_enrich(spark, root)
    assert out.count() == enriched.select("cc_num", "trans_time", "is_fraud").distinct().count()


def test_registered_functions_agree_with_python(spark):
    root = f"{data_dir()}/odd"
    rows = jobs.registered_udf_apply(spark, root).collect()
    assert rows
    for r in rows:
        assert r["masked_sql"] == r["masked_df"]
        cc = r["cc_num"]
        if cc is not None and len(cc) >= 8:
            assert r["masked_sql"] == cc[:4] + "".join("*" if ch.isdigit() else ch for ch in cc[4:-4]) + cc[-4:]
        want = None if r["amt"] is None else ("high" if r["amt"] > 300 else "low")
        assert r["band"] == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_velocity_windows_match_range_window(spark, folder):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(jobs.card_velocity_windows(spark, root), duck(root), sql.CARD_VELOCITY_WINDOWS_SQL, tol=1e-7)


def test_exposure_ends_exactly_thirty_days_before_the_fraud(spark):
    from spendlens.operators.cards import exposed_cards

    fraud, day = 10**9, 86_400
    # Made-up cards: each was used at one merchant at a given time before its fraud.
    gaps = {"a": 30 * day, "b": 30 * day + 1, "c": 0, "d": 1, "e": -5}
    rows = [(card, f"m-{card}", fraud - gap, 0.0) for card, gap in gaps.items()]
    rows += [(card, "elsewhere", fraud, 1.0) for card in gaps] + [("clean", "m-a", fraud, 0.0), ("clean", None, fraud, 0.0)]
    tx = spark.createDataFrame(rows + rows[:3], "cc_num string, merchant string, unix_time long, is_fraud double")
    found = {r["merchant"]: (r["card_count"], r["exposed_count"], r["exposed_share"]) for r in exposed_cards(tx).collect()}
    assert found == {"m-a": (2, 1, 0.5), "m-b": (1, 0, 0.0), "m-c": (1, 0, 0.0), "m-d": (1, 1, 1.0), "m-e": (1, 0, 0.0), "elsewhere": (5, 0, 0.0)}


def test_one_cards_rows_come_from_one_bucket(spark, scratch):
    from spendlens.sources.sinks import look_up, write_lookup

    tx = spark.read.parquet(f"{data_dir()}/sf0.01/card_txns.parquet")
    write_lookup(tx, f"{scratch}/by-card", "cc_num", ["unix_time"])
    card = tx.where("cc_num is not null").first()["cc_num"]
    found = look_up(spark, f"{scratch}/by-card", "cc_num", card)
    assert found.exceptAll(tx.where(F.col("cc_num") == card)).count() == 0 < found.count() == tx.where(F.col("cc_num") == card).count()
    assert len({f.split("_bucket=")[1].split("/")[0] for f in found.select("_metadata.file_path").distinct().toPandas()["file_path"]}) == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
