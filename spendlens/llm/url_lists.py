"""URL filtering with dated lists: each capture is judged by the entries active when it was fetched.

List events (an entry added or removed on a date) become validity intervals.
A capture looks up its host, every parent domain and its leading paths,
and an as-of join keeps the intervals that contain the time of the fetch.
Everything is DataFrame functions; a host with a large share of the captures
is an ordinary skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST_HOST = 253


def validity_intervals(events: DataFrame) -> DataFrame:
    """Columns list_name, entry, valid_from, valid_to (exclusive; null: still valid) from dated list events.

    `events` has list_name, entry, event_at and action (`add` or `remove`).  An
    event holds until the next one of the same entry; of several at one time a
    removal wins.  Repeated events change nothing.  Events with a null entry,
    time or list, or another action, are ignored.
    """
    known = events.where(F.col("action").isin("add", "remove")).dropna(subset=["list_name", "entry", "event_at"])
    known = known.groupBy("list_name", F.lower(F.trim("entry")).alias("entry"), "event_at").agg(F.max("action").alias("action"))
    following = F.lead("event_at").over(Window.partitionBy("list_name", "entry").orderBy("event_at"))
    return known.withColumn("valid_to", following).where(F.col("action") == "add").select(
        "list_name", "entry", F.col("event_at").alias("valid_from"), "valid_to"
    )


def lookup_keys(url: Column, depths: list[int] | None = None) -> Column:
    """What a list may name to cover a URL: its host, parent domains, and host with leading path segments.

    `depths` are the numbers of segments to look up; by default every leading path is.
    """
    parts = r"^\s*[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)(?::[0-9]*+)?/?([^?#]*+)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.$", "")
    labels = F.split(host, r"\.")
    segments = F.filter(F.split(F.regexp_extract(url, parts, 2), "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    wanted = F.sequence(F.lit(0), F.size(segments)) if depths is None else F.array(*(F.lit(k) for k in [0, *depths]))
    paths = F.transform(
        F.filter(wanted, lambda k: (k > 0) & (k <= F.size(segments))),
        lambda k: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(segments, 1, k), "/"))),
    )
    usable = (host != "") & (F.length(host) <= LONGEST_HOST)
    return F.when(usable, F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, events: DataFrame, key: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """One row per distinct capture: its key, url, fetch time, `lists` that covered it then, and `blocked`.

    Captures with a null or malformed URL or a null fetch time are covered by
    no list.  Exactly repeated captures give one row.  Other columns of either
    input are not read.
    """
    pages = captures.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    # Only depths that some entry has, so that a URL with very many segments doesn't become as many long keys.
    depths = [r[0] for r in events.dropna(subset=["entry"]).select(F.size(F.split("entry", "/")) - 1).distinct().collect()]
    looked_up = pages.withColumn("entry", F.explode_outer(lookup_keys(F.col("url"), depths)))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    matched = looked_up.alias("c").join(validity_intervals(events).alias("v"), (F.col("c.entry") == F.col("v.entry")) & active, "left")
    judged = matched.groupBy("page_id", "url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    return judged.select(
        F.col("page_id").alias(key), F.col("url").alias(url), F.col("fetched_at").alias(fetched_at), "lists",
        (F.size("lists") > 0).alias("blocked"),
    )
