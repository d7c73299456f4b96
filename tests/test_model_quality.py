"""Held-out quality of the fitted models at the scale where the quality bars apply."""

import pytest
from pyspark.sql import functions as F
from spendlens.plans import model_jobs as jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.1"


def _accuracy(pred, label, prediction):
    return pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


def _majority_share(pred, label):
    counts = pred.groupBy(label).count().collect()
    return max(r["count"] for r in counts) / sum(r["count"] for r in counts)


def test_wine_models_clear_their_bars(spark, root):
    tree = jobs.wine_tree_classify(spark, root)
    forest = jobs.wine_forest_classify(spark, root)
    tree_acc = _accuracy(tree, "cultivar", "prediction")
    forest_acc = _accuracy(forest, "cultivar", "prediction")
    assert tree_acc > _majority_share(tree, "cultivar") and tree_acc >= 0.65
    assert forest_acc >= 0.65 and forest_acc >= tree_acc - 0.05


def test_document_classifier_is_not_worse_than_majority(spark, root):
    pred = jobs.document_bayes_classify(spark, root)
    assert _accuracy(pred, "quality", "prediction") >= _majority_share(pred, "quality") - 0.02


def test_film_model_beats_the_mean_rating(spark, root):
    row = jobs.film_test_rmse(spark, root).first()
    assert row["model_rmse"] < row["mean_rmse"]


def test_film_recommendations_are_ranked_and_distinct(spark, root):
    recs = jobs.film_als_recommend(spark, root)
    assert recs.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("rank")
    bad = recs.withColumn("prev", F.lag("score").over(w)).where(F.col("score") > F.col("prev") + 1e-6)
    assert bad.count() == 0
