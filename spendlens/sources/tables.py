"""Declared schemas of the raw tables the jobs receive, and a reader for them.

Jobs read with a declared schema at the pipeline boundary, so a missing or
retyped column fails fast instead of being inferred differently per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account", T.StructType([
        T.StructField("number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ])),
    T.StructField("date", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

TXN_LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ACCOUNT_BASELINE_SCHEMA = T.StructType([
    T.StructField("account_number", T.StringType()),
    T.StructField("average_transaction", T.DoubleType()),
])

CARD_HOLDERS_SCHEMA = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.TimestampType()),
])

CARD_TXNS_SCHEMA = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("trans_date", T.StringType()),
    T.StructField("trans_time", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.DoubleType()),
])

CARD_MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

WORKFLOW_META_SCHEMA = T.StructType([
    T.StructField("pk_id", T.LongType()),
    T.StructField("seq_id", T.IntegerType()),
    T.StructField("work_flow", T.StringType()),
    T.StructField("comp_name", T.StringType()),
    T.StructField("comp_param", T.StringType()),
    T.StructField("comp_value", T.StringType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_date", T.StringType()),
])

RUN_AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("work_flow", T.StringType()),
    T.StructField("bus_date", T.StringType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("target_count", T.LongType()),
    T.StructField("run_seconds", T.DoubleType()),
    T.StructField("etl_time_stamp", T.TimestampType()),
])

WINE_SAMPLES_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("cultivar", T.IntegerType())]
    + [T.StructField(name, T.DoubleType()) for name in (
        "alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols", "flavanoids",
        "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue", "od280_od315", "proline")])

_TEXT, _WHOLE, _LONG, _DOUBLE = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
HOUSE_SALES_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("id", _LONG), ("date", _TEXT), ("price", _DOUBLE), ("bedrooms", _WHOLE), ("bathrooms", _DOUBLE),
    ("sqft_living", _WHOLE), ("sqft_lot", _LONG), ("floors", _DOUBLE), ("waterfront", _WHOLE), ("view", _WHOLE),
    ("condition", _WHOLE), ("grade", _WHOLE), ("sqft_above", _WHOLE), ("sqft_basement", _WHOLE), ("yr_built", _WHOLE),
    ("yr_renovated", _WHOLE), ("zipcode", _TEXT), ("lat", _DOUBLE), ("long", _DOUBLE), ("sqft_living15", _WHOLE),
    ("sqft_lot15", _LONG))])

DECLARED = {
    "ledger": LEDGER_SCHEMA,
    "txn_log": TXN_LOG_SCHEMA,
    "account_baseline": ACCOUNT_BASELINE_SCHEMA,
    "card_holders": CARD_HOLDERS_SCHEMA,
    "card_txns": CARD_TXNS_SCHEMA,
    "card_messages": CARD_MESSAGES_SCHEMA,
    "workflow_meta": WORKFLOW_META_SCHEMA,
    "run_audit": RUN_AUDIT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table, with its declared schema when the library has one."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
