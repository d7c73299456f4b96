"""Column helpers and readers on small made-up rows."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.columns import capitalize_pieces, haversine_km, title_case
from spendlens.operators.conform import conform_schema


def test_columns_are_found_by_name_and_misfits_reported(spark):
    # Made-up text columns in another order and case, one unknown and one missing.
    df = spark.createDataFrame([("x", " 3.0 ", "2.5", "9007199254740993"), (None, "3.5", "abc", " "), ("", None, "1e3", "7")], "S string, N string, D string, BIG string")
    schema = T.StructType.fromDDL("big long, d double, missing int, n int, s string")
    rows = [tuple(r)[:5] + ({m["column"]: m["text"] for m in r["misfits"]},) for r in conform_schema(df.withColumn("other", F.lit(1)), schema).collect()]
    assert rows == [(9007199254740993, 2.5, None, 3, "x", {}), (None, None, None, None, None, {"big": " ", "d": "abc", "n": "3.5"}), (7, 1000.0, None, None, "", {})]


def test_name_helpers_follow_unicode_and_keep_inner_case(spark):
    df = spark.createDataFrame([("  éLODIE de la CRUZ ", "sound mcTechnician")], "n string, j string")
    r = df.select(title_case("n").alias("t"), capitalize_pieces("j").alias("c")).first()
    assert r["t"] == "Élodie De La Cruz" and r["c"] == "Sound McTechnician"


def test_great_circle_distance_matches_arcs_of_known_angle(spark):
    # A quarter and half of the globe, a degree along a meridian, and no way at all.
    rows = [(0.0, 0.0, 0.0, 90.0, 90), (0.0, 10.0, 0.0, -170.0, 180), (40.0, 7.0, 41.0, 7.0, 1), (-5.0, 3.0, -5.0, 3.0, 0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, degrees int")
    for r in df.select(haversine_km("a", "b", "c", "d", radius=1000.0).alias("km"), "degrees").collect():
        assert abs(r["km"] - 1000 * math.radians(r["degrees"])) < 1e-6
