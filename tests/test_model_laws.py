"""Laws of the model jobs that have no fixed output: splits, derived features, clusters, rankings."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spendlens.plans import model_jobs as jobs
from tests.conftest import data_dir


def test_house_split_share_and_stability(spark):
    root = f"{data_dir()}/sf0.1"
    split = jobs.house_split(spark, root)
    per_id = split.groupBy("id").agg(F.countDistinct("split").alias("sides"), F.first("split").alias("s"))
    assert per_id.where("sides > 1").count() == 0
    share = per_id.agg(F.avg((F.col("s") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) <= 0.02
    again = jobs.house_split(spark, root).repartition(7)
    assert split.exceptAll(again).count() == 0


def test_house_auto_features_match_a_direct_computation(spark):
    root = f"{data_dir()}/sf0.01"
    got = {(r["id"], r["date"]): r["features"] for r in jobs.house_auto_features(spark, root).collect()}
    h = pd.read_parquet(f"{root}/house_sales.parquet")
    numeric = [c for c in h.columns if c not in ("id", "price", "date", "zipcode")]
    h = h.dropna(subset=numeric)

    def one_hot(col):
        counts = h[col].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        index = {v: i for i, v in enumerate(order)}
        width = len(order) - 1
        return lambda v: [1.0 if index[v] == i else 0.0 for i in range(width)]

    encoders = {"date": one_hot("date"), "zipcode": one_hot("zipcode")}
    for row in h.itertuples(index=False):
        want = []
        for col in h.columns:
            if col in ("id", "price"):
                continue
            want += encoders[col](getattr(row, col)) if col in encoders else [float(getattr(row, col))]
        assert np.allclose(got[(row.id, row.date)], want)


def test_kmeans_assigns_each_vector_to_its_nearest_centre(spark):
    root = f"{data_dir()}/sf0.01"
    clusters = jobs.embedding_kmeans(spark, root)
    emb = spark.read.parquet(f"{root}/embeddings.parquet").where(F.col("embedding").isNotNull())
    pdf = emb.join(clusters, "vec_id").toPandas()
    assert pdf["cluster"].nunique() <= 5
    x = np.vstack(pdf["embedding"].to_numpy()).astype(float)
    centres = {c: x[pdf["cluster"].to_numpy() == c].mean(axis=0) for c in pdf["cluster"].unique()}
    keys = sorted(centres)
    dist = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in keys], axis=1)
    nearest = np.array(keys)[dist.argmin(axis=1)]
    own = dist[np.arange(len(x)), [keys.index(c) for c in pdf["cluster"]]]
    ok = (nearest == pdf["cluster"].to_numpy()) | np.isclose(own, dist.min(axis=1), rtol=1e-6)
    assert ok.mean() >= 0.99
    assert clusters.exceptAll(jobs.embedding_kmeans(spark, root)).count() == 0


def test_titles_follow_the_per_user_ranking(spark):
    root = f"{data_dir()}/sf0.01"
    titled = jobs.film_recommend_titles(spark, root)
    top = jobs.film_als_recommend(spark, root, n=5)
    joined = titled.join(top, ["user_id", "rank"])
    assert joined.count() == titled.count()
    assert joined.where(titled["movie_id"] != top["movie_id"]).count() == 0
