"""Descriptive model, text and film jobs against their expected-result SQL."""

import pytest

from spendlens.plans import model_jobs as jobs
from spendlens.plans import model_sql as sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.house_sale_prep, sql.HOUSE_SALE_PREP_SQL),
    (jobs.house_feature_stats, sql.HOUSE_FEATURE_STATS_SQL),
    (jobs.house_standardize, sql.HOUSE_STANDARDIZE_SQL),
    (jobs.house_linear_regression, sql.HOUSE_LINEAR_REGRESSION_SQL),
    (jobs.house_regression_metrics, sql.HOUSE_REGRESSION_METRICS_SQL),
    (jobs.wine_libsvm_round_trip, sql.WINE_LIBSVM_ROUND_TRIP_SQL),
    (jobs.document_tfidf_exact, sql.DOCUMENT_TFIDF_EXACT_SQL),
    (jobs.vocabulary_index, sql.VOCABULARY_INDEX_SQL),
    (jobs.document_word_count, sql.DOCUMENT_WORD_COUNT_SQL),
    (jobs.document_top_phrases, sql.DOCUMENT_TOP_PHRASES_SQL),
    (jobs.conversation_token_counts, sql.CONVERSATION_TOKEN_COUNTS_SQL),
    (jobs.embedding_feature_stats, sql.EMBEDDING_FEATURE_STATS_SQL),
    (jobs.cluster_silhouette, sql.CLUSTER_SILHOUETTE_SQL),
    (jobs.cluster_profile, sql.CLUSTER_PROFILE_SQL),
    (jobs.embedding_multiclass_metrics, sql.EMBEDDING_MULTICLASS_METRICS_SQL),
    (jobs.ratings_film_pairs, sql.RATINGS_FILM_PAIRS_SQL),
    (jobs.rating_zscore, sql.RATING_ZSCORE_SQL),
    (jobs.ratings_pivot, sql.RATINGS_PIVOT_SQL),
    (jobs.film_genres_explode, sql.FILM_GENRES_EXPLODE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, query):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(job(spark, root), duck(root), query, tol=1e-6)


def test_vector_stats_of_uneven_vectors(spark):
    from spendlens.ml.features import vector_stats

    rows = [([1e9 + 1, 5.0],), ([1e9 + 2, None],), ([1e9 + 3],), (None,), ([],)]
    found = {r["feature"]: tuple(r)[1:] for r in vector_stats(spark.createDataFrame(rows, "features array<double>")).collect()}
    assert found == {0: (1e9 + 1, 1e9 + 3, 1e9 + 2, 1.0), 1: (5.0, 5.0, 5.0, 0.0)}
