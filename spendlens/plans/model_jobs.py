"""Machine-learning jobs: house prices, wine cultivars, documents, embeddings, films.

Every model is fitted with Spark ML on a hash-decided split (stable under
repartitioning) and reports held-out rows.  Descriptive measures are plain
aggregates, so they scale with Spark's partial aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import parse_compact_date
from spendlens.ml import features as fx
from spendlens.operators import evaluation, text
from spendlens.session import job_folder
from spendlens.sources.files import read_libsvm, read_text_records
from spendlens.sources.sinks import write_text_lines
from spendlens.sources.tables import WINE_SAMPLES_SCHEMA, read_table

SEED = 42

# Houses ---------------------------------------------------------------------

HOUSE_TREE_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view",
                       "condition", "grade", "yr_built", "yr_renovated", "lat", "long"]
HOUSE_LINEAR_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view",
                         "condition", "grade", "yr_built", "yr_renovated"]
HOUSE_SCALED_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "grade", "yr_built"]
HOUSE_DESCRIBED = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "grade", "yr_built"]


def _houses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "house_sales")


def house_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 sides decided by a hash of the house id and seed 42."""
    return _houses(spark, root).select("id", "date", fx.split_label(0.8, "id", seed=SEED).alias("split"))


def house_sale_prep(spark: SparkSession, root: str) -> DataFrame:
    h = _houses(spark, root)
    return h.select(
        "id",
        parse_compact_date("date").alias("sale_date"),
        F.when(F.col("yr_renovated") != 0, F.col("yr_renovated")).alias("renovated_year"),
        F.when(F.col("yr_renovated") == 0, F.lit("never"))
        .when(F.col("yr_renovated") > 0, F.lit("renovated")).alias("renovation_state"),
    )


def house_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    return fx.describe_columns(_houses(spark, root), HOUSE_DESCRIBED)


def house_standardize(spark: SparkSession, root: str) -> DataFrame:
    kept = fx.without_null(_houses(spark, root), HOUSE_SCALED_FEATURES)
    return fx.standardize(kept, HOUSE_SCALED_FEATURES, "scaled").select("id", "date", "scaled")


def house_auto_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors derived from the schema: strings one-hot, numbers as they are."""
    h = _houses(spark, root)
    pipeline, numeric = fx.auto_feature_pipeline(h.schema, exclude=["id", "price"])
    kept = fx.without_null(h, numeric)
    model = pipeline.fit(kept)
    return model.transform(kept).select("id", "date", vector_to_array("features").alias("features"))


def house_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of price on living area, from one aggregation pass."""
    h = _houses(spark, root).where(F.col("sqft_living").isNotNull() & F.col("price").isNotNull())
    x, y = F.col("sqft_living").cast("double"), F.col("price")
    return h.agg(
        (F.covar_samp(x, y) / F.var_samp(x)).alias("slope"),
        F.avg(y).alias("_my"), F.avg(x).alias("_mx"), F.count(F.lit(1)).alias("row_count"),
    ).select("slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "row_count")


def house_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error measures of a stand-in prediction: the mean price of the house's zip code."""
    h = _houses(spark, root)
    by_zip = h.groupBy("zipcode").agg(F.avg("price").alias("prediction"))
    scored = h.join(by_zip, h["zipcode"].eqNullSafe(by_zip["zipcode"])).select("price", "prediction")
    return evaluation.regression_metrics(scored, "price", "prediction")


def _house_model_rows(spark: SparkSession, root: str, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    h = fx.without_null(_houses(spark, root), cols)
    train, test = fx.hash_split(h, 0.8, "id", seed=SEED)
    return train, test


def _house_predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("id", "date", "price", F.col("prediction").cast("double"))


def house_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    train, test = _house_model_rows(spark, root, HOUSE_LINEAR_FEATURES + ["zipcode"])
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="zipcode", outputCol="zip_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="zip_idx", outputCol="zip_vec", dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=HOUSE_LINEAR_FEATURES + ["zip_vec"], outputCol="features"),
        LinearRegression(labelCol="price", regParam=1.0, elasticNetParam=0.8, maxIter=100),
    ])
    return _house_predictions(pipeline.fit(train), test)


def _house_tree_pipeline(regressor) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=HOUSE_TREE_FEATURES, outputCol="features"), regressor])


def house_tree_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = _house_model_rows(spark, root, HOUSE_TREE_FEATURES)
    tree = DecisionTreeRegressor(labelCol="price", impurity="variance", maxDepth=10, maxBins=20, seed=SEED)
    return _house_predictions(_house_tree_pipeline(tree).fit(train), test)


def house_boosted_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = _house_model_rows(spark, root, HOUSE_TREE_FEATURES)
    gbt = GBTRegressor(labelCol="price", lossType="squared", stepSize=0.3, maxDepth=6, maxIter=10, seed=SEED)
    return _house_predictions(_house_tree_pipeline(gbt).fit(train), test)


# Wine ------------------------------------------------------------------------

WINE_MEASURES = ["alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols", "flavanoids",
                 "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue", "od280_od315", "proline"]


def _wine_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    w = fx.without_null(read_table(spark, root, "wine_samples"), WINE_MEASURES)
    w = w.select("sample_id", "cultivar", fx.as_vector(WINE_MEASURES), F.col("cultivar").cast("double").alias("label"))
    return fx.hash_split(w, 0.7, "sample_id", seed=SEED)


def _wine_predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("sample_id", "cultivar", F.col("prediction").cast("int").alias("prediction"))


def wine_text_import(spark: SparkSession, path: str) -> DataFrame:
    """Lab measurements from lines of fields between semicolons, with decimal commas; lines without a whole number
    as their id (the header among them) are skipped, and fields that are no number become null.
    """
    return read_text_records(spark, path, ";", WINE_SAMPLES_SCHEMA, id_field="sample_id", decimal_comma=True)


def wine_tree_classify(spark: SparkSession, root: str) -> DataFrame:
    train, test = _wine_split(spark, root)
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED)
    return _wine_predictions(tree.fit(train), test)


def wine_forest_classify(spark: SparkSession, root: str) -> DataFrame:
    """Random forest; the fitted model and its tree rules are saved in the job folder."""
    folder = job_folder(spark, "wine_forest")
    train, test = _wine_split(spark, root)
    forest = RandomForestClassifier(numTrees=10, impurity="entropy", maxDepth=20, maxBins=34, seed=SEED)
    model = forest.fit(train)
    model.write().overwrite().save(f"{folder}/model")
    rules = spark.createDataFrame([(model.toDebugString,)], "value string")
    write_text_lines(rules, f"{folder}/rules", single_file=True)
    return _wine_predictions(model, test)


def wine_libsvm_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write wine samples as LibSVM text (1-based, zeros left out) and read them back."""
    folder = job_folder(spark, "wine_libsvm")
    w = fx.without_null(read_table(spark, root, "wine_samples"), WINE_MEASURES)
    write_text_lines(libsvm_lines(w, "cultivar", WINE_MEASURES), f"{folder}/libsvm")
    back = read_libsvm(spark, f"{folder}/libsvm", len(WINE_MEASURES))
    return back.select("label", vector_to_array("features").alias("features"))


def libsvm_lines(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """``label index:value ...`` text per row, indexes 1-based, zero values left out."""
    pairs = [F.when(F.col(c) != 0, F.concat(F.lit(f"{i + 1}:"), F.col(c).cast("double").cast("string")))
             for i, c in enumerate(cols)]
    return df.select(F.concat_ws(" ", F.col(label).cast("double").cast("string"), *pairs).alias("value"))


# Documents -------------------------------------------------------------------


def document_tfidf_exact(spark: SparkSession, root: str) -> DataFrame:
    return text.tfidf_exact(read_table(spark, root, "documents"))


def vocabulary_index(spark: SparkSession, root: str) -> DataFrame:
    return text.vocabulary_index(read_table(spark, root, "documents"))


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(read_table(spark, root, "documents"))


def document_top_phrases(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return text.top_phrase_heads(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), n)


def conversation_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return text.token_counts_by_key(read_table(spark, root, "conversations"), "conv_id", "text")


def document_tfidf_hashed(spark: SparkSession, root: str, num_features: int = 100000) -> DataFrame:
    """Hashed term counts times ln((N + 1) / (df + 1)), as sparse (index, value) entries per document.

    Terms are lower-cased whitespace pieces; each term is hashed (32-bit
    Murmur3, as Spark's SQL ``hash``) into ``num_features`` buckets.  The
    computation stays in long form (document, bucket) with two grouped
    aggregations and a join, so no document ever materialises a dense
    ``num_features``-wide vector.
    """
    return text.tfidf_hashed(read_table(spark, root, "documents"), num_features)


def document_bayes_classify(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes over TF-IDF of whitespace tokens, predicting document quality."""
    docs = read_table(spark, root, "documents").where(F.col("text").isNotNull())
    labels = read_table(spark, root, "labels")
    joined = docs.join(labels, "doc_id").groupBy("text", "quality").agg(F.min("doc_id").alias("doc_id"))
    data = joined.select("doc_id", "text", "quality", F.col("quality").cast("double").alias("label"))
    train, test = fx.hash_split(data, 0.8, "doc_id", seed=SEED)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="terms", pattern="\\s+", toLowercase=True),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("doc_id", "quality", F.col("prediction").cast("int").alias("prediction"))


# Embeddings ------------------------------------------------------------------


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embedding rows that hold a vector (a null embedding is not one)."""
    return _embeddings(spark, root).where(F.col("embedding").isNotNull())


def embedding_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k-means (k=5, seed 1, 20 iterations) on the 64 values; centres kept in the job folder."""
    folder = job_folder(spark, "embedding_kmeans")
    vectors = _vectors(spark, root).select("vec_id", array_to_vector(
        F.transform("embedding", lambda v: v.cast("double"))).alias("features"))
    model = KMeans(k=k, seed=1, maxIter=20, distanceMeasure="euclidean").fit(vectors)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    centres.write.mode("overwrite").parquet(f"{folder}/centres")
    return model.transform(vectors).select("vec_id", F.col("prediction").cast("int").alias("cluster"))


def embedding_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean and variance of every position of the embedding vectors."""
    return fx.vector_stats(_embeddings(spark, root), "embedding")


def cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    e = _vectors(spark, root)
    return evaluation.silhouette(e.select(F.col("label").alias("cluster"),
                                          F.transform("embedding", lambda v: v.cast("double")).alias("x")))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    e = _vectors(spark, root).select(
        F.col("label").alias("cluster"),
        array_to_vector(F.transform("embedding", lambda v: v.cast("double"))).alias("v"))
    return e.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), Summarizer.mean(F.col("v")).alias("m")).select(
        F.col("cluster").cast("int"), "size", vector_to_array("m").alias("mean_embedding"))


def embedding_multiclass_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells of a stand-in rule: the index of the largest of the first ten values."""
    head = F.slice("embedding", 1, 10)
    pred = _embeddings(spark, root).select(
        F.col("label").cast("int").alias("label"),
        (F.array_position(head, F.array_max(head)) - 1).cast("int").alias("prediction"))
    out = evaluation.multiclass_metrics(pred, "label", "prediction")
    return out.select(F.col("label").cast("int"), F.col("prediction").cast("int"), "row_count", "accuracy",
                      "weighted_f1")


# Films -------------------------------------------------------------------------


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Non-null ratings, the latest per (user, film); ties on time go to the larger rating."""
    latest = F.max(F.struct("rated_at", "rating")).alias("r")
    return ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(latest).select(
        "user_id", "movie_id", F.col("r.rating").alias("rating"))


def fit_film_model(spark: SparkSession, root: str):
    """Explicit ALS (5 iterations, regularisation 0.1) on an 80/20 hash split."""
    data = latest_ratings(read_table(spark, root, "ratings")).select(
        F.col("user_id").cast("int").alias("user"), F.col("movie_id").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"))
    train, test = fx.hash_split(data, 0.8, "user", "item", seed=SEED)
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", maxIter=5, regParam=0.1,
              coldStartStrategy="drop", seed=SEED)
    return als.fit(train), train, test


def ranked(recs: DataFrame, who: str, what: str, id_out: str, item_out: str) -> DataFrame:
    """Flatten ``recommendations`` arrays into rank-numbered rows."""
    return recs.select(F.col(who).cast("long").alias(id_out), F.posexplode("recommendations").alias("p", "r")).select(
        id_out, (F.col("p") + 1).cast("int").alias("rank"), F.col(f"r.{what}").cast("long").alias(item_out),
        F.col("r.rating").cast("float").alias("score"))


def film_als_recommend(spark: SparkSession, root: str, n: int = 3, side: str = "users") -> DataFrame:
    """Top ``n`` films per training user (or, with ``side="films"``, top users per film)."""
    model, _, _ = fit_film_model(spark, root)
    if side == "films":
        return ranked(model.recommendForAllItems(n), "item", "user", "movie_id", "user_id")
    return ranked(model.recommendForAllUsers(n), "user", "item", "user_id", "movie_id")


def film_test_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of the film model next to that of predicting the training mean."""
    model, train, test = fit_film_model(spark, root)
    mean = train.agg(F.avg("rating").alias("m"))
    scored = model.transform(test).crossJoin(F.broadcast(mean))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("m"), 2))).alias("mean_rmse"),
    )


def film_recommend_titles(spark: SparkSession, root: str, n: int = 5, users: int = 10) -> DataFrame:
    """Recommendations for the most active users, with film titles, sorted by score."""
    model, _, _ = fit_film_model(spark, root)
    ratings = read_table(spark, root, "ratings")
    active = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("user_id").asc()).limit(users).select(F.col("user_id").cast("int").alias("user"))
    recs = ranked(model.recommendForUserSubset(active, n), "user", "item", "user_id", "movie_id")
    films = read_table(spark, root, "films").select("movie_id", "title")
    return recs.join(films, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "score").orderBy(
        F.col("score").desc(), "user_id", "rank")


def merchant_implicit_recommend(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Implicit ALS on how often each card uses each merchant; top merchants per card.

    Cards and merchants get dense integer ids from range-partitioned
    positions (computed and joined back on the cluster), so no id table
    passes through the driver.
    """
    from spendlens.operators.sequence import POS, with_global_position

    tx = read_table(spark, root, "card_txns").where(F.col("merchant").isNotNull())
    counts = tx.groupBy("cc_num", "merchant").agg(F.count(F.lit(1)).cast("float").alias("uses"))
    cards = with_global_position(counts.select("cc_num").distinct(), ["cc_num"]).select(
        "cc_num", F.col(POS).cast("int").alias("user"))
    merchants = with_global_position(counts.select("merchant").distinct(), ["merchant"]).select(
        "merchant", F.col(POS).cast("int").alias("item"))
    data = counts.join(cards, "cc_num").join(merchants, "merchant").select("user", "item", "uses")
    als = ALS(userCol="user", itemCol="item", ratingCol="uses", implicitPrefs=True, maxIter=10, regParam=0.2,
              seed=SEED)
    recs = ranked(als.fit(data).recommendForAllUsers(n), "user", "item", "user", "item")
    return recs.join(cards, "user").join(merchants, "item").select("cc_num", "rank", "merchant", "score")


def ratings_film_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with its film, both kept whole as records (inner join on the film id)."""
    r = read_table(spark, root, "ratings")
    f = read_table(spark, root, "films")
    left = r.select(F.col("movie_id").alias("_k"), F.struct(*r.columns).alias("rating"))
    right = f.select(F.col("movie_id").alias("_k"), F.struct(*f.columns).alias("film"))
    return left.join(right, "_k").select("rating", "film")


def rating_zscore(spark: SparkSession, root: str) -> DataFrame:
    r = read_table(spark, root, "ratings").where(F.col("rating").isNotNull())
    stats = r.agg(F.avg("rating").alias("_m"), F.stddev_samp("rating").alias("_s"))
    x = F.col("rating").cast("double")
    return r.crossJoin(F.broadcast(stats)).select(
        "user_id", "movie_id", "rated_at", x.alias("rating"),
        F.when(F.col("_s") != 0, (x - F.col("_m")) / F.col("_s")).alias("zscore"))


def ratings_pivot(spark: SparkSession, root: str, default: float = 3.0, films: int = 5) -> DataFrame:
    """User-by-film matrix of each user's first rating of the most-rated films."""
    r = read_table(spark, root, "ratings")
    top = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("movie_id").asc()).limit(films)
    # At most ``films`` rows: the ranking window is bounded by the parameter.
    top = top.select("movie_id", F.row_number().over(Window.orderBy(F.col("n").desc(), "movie_id")).alias("slot"))
    slots = [row["movie_id"] for row in top.orderBy("slot").collect()]
    first = F.min(F.struct("rated_at", "rating")).alias("f")
    firsts = r.where(F.col("movie_id").isin(slots)).groupBy("user_id", "movie_id").agg(first).select(
        "user_id", "movie_id", F.col("f.rating").cast("double").alias("rating"))
    pivoted = firsts.groupBy("user_id").pivot("movie_id", slots).agg(F.first("rating"))
    users = r.select("user_id").distinct()
    out = users.join(pivoted, "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(str(m)), F.lit(default)).alias(f"film_{i + 1}")
                                   for i, m in enumerate(slots)],
                      *[F.lit(default).alias(f"film_{i + 1}") for i in range(len(slots), films)])


def film_genres_explode(spark: SparkSession, root: str) -> DataFrame:
    f = read_table(spark, root, "films")
    return f.select("movie_id", F.posexplode_outer(F.split("genres", "\\|", -1)).alias("position", "genre")).select(
        "movie_id", F.coalesce(F.col("position"), F.lit(0)).cast("int").alias("position"), "genre")

