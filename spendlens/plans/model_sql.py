"""Expected-result SQL (DuckDB dialect) for the descriptive model, text and film jobs."""

HOUSE_SALE_PREP_SQL = """
SELECT id,
       CASE WHEN regexp_full_match(date, '[0-9]{8}T[0-9]{6}')
            THEN CAST(try_strptime(date, '%Y%m%dT%H%M%S') AS DATE) END AS sale_date,
       CASE WHEN yr_renovated <> 0 THEN yr_renovated END AS renovated_year,
       CASE WHEN yr_renovated = 0 THEN 'never' WHEN yr_renovated > 0 THEN 'renovated' END AS renovation_state
FROM house_sales
"""

_DESCRIBED = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "grade", "yr_built"]

HOUSE_FEATURE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"var_samp({c}) AS variance, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM house_sales"
    for c in _DESCRIBED
)

_SCALED = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "grade", "yr_built"]

HOUSE_STANDARDIZE_SQL = (
    "WITH k AS (SELECT * FROM house_sales WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _SCALED) + "), "
    "s AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _SCALED) + " FROM k) "
    "SELECT id, date, [" + ", ".join(
        f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in _SCALED) + "] AS scaled FROM k, s"
)

HOUSE_LINEAR_REGRESSION_SQL = """
SELECT regr_slope(price, sqft_living) AS slope, regr_intercept(price, sqft_living) AS intercept,
       count(*) AS row_count
FROM house_sales WHERE price IS NOT NULL AND sqft_living IS NOT NULL
"""

HOUSE_REGRESSION_METRICS_SQL = """
WITH z AS (SELECT zipcode, avg(price) AS p FROM house_sales GROUP BY zipcode),
s AS (SELECT h.price AS y, z.p FROM house_sales h JOIN z ON h.zipcode IS NOT DISTINCT FROM z.zipcode),
m AS (SELECT avg(y) AS my FROM s)
SELECT avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) AS r2,
       avg((p - my) * (p - my)) AS explained_variance, max(abs(y - p)) AS max_error, avg(y) AS mean_label
FROM s, m
"""

_WINE = ["alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols", "flavanoids",
         "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue", "od280_od315", "proline"]

WINE_LIBSVM_ROUND_TRIP_SQL = (
    "SELECT CAST(cultivar AS DOUBLE) AS label, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _WINE)
    + "] AS features FROM wine_samples WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _WINE)
)

_TERMS = """
WITH t AS (
  SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda w: w <> '')) AS term
  FROM documents
), tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
"""

DOCUMENT_TFIDF_EXACT_SQL = _TERMS + """
SELECT tf.doc_id, tf.term, tf.tf, df.df, tf.tf * ln((SELECT count(*) FROM documents) / (df.df + 1)) AS tfidf
FROM tf JOIN df USING (term)
"""

VOCABULARY_INDEX_SQL = _TERMS + """
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, df AS doc_freq FROM df
"""

_WORDS = """
WITH texts AS (SELECT DISTINCT text FROM documents WHERE text IS NOT NULL AND text <> ''),
words AS (SELECT unnest(list_filter(string_split(text, ' '), lambda w: w <> '')) AS word FROM texts)
"""

DOCUMENT_WORD_COUNT_SQL = _WORDS + "SELECT word, count(*) AS word_count FROM words GROUP BY word"

DOCUMENT_TOP_PHRASES_SQL = _WORDS + """
, heads AS (SELECT DISTINCT list_filter(string_split(text, ' '), lambda w: w <> '')[1] AS word FROM benchmark),
c AS (SELECT word, count(*) AS occurrences FROM words WHERE word IN (SELECT word FROM heads WHERE word IS NOT NULL)
      GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 10
"""

CONVERSATION_TOKEN_COUNTS_SQL = """
WITH t AS (
  SELECT conv_id, unnest(list_filter(string_split(text, ' '), lambda w: w <> '')) AS token FROM conversations
), c AS (SELECT conv_id, token, count(*) AS n FROM t GROUP BY conv_id, token)
SELECT conv_id, list(struct_pack(token := token, count := n) ORDER BY token) AS token_counts
FROM c GROUP BY conv_id
"""

CLUSTER_SILHOUETTE_SQL = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS x FROM embeddings WHERE embedding IS NOT NULL),
d AS (
  SELECT a.vec_id, a.label AS own, b.label AS other,
         list_sum(list_transform(list_zip(a.x, b.x), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dist
  FROM e a JOIN e b ON a.vec_id <> b.vec_id
), m AS (SELECT vec_id, own, other, avg(dist) AS md FROM d GROUP BY vec_id, own, other),
sizes AS (SELECT label, count(*) AS n FROM e GROUP BY label),
per AS (
  SELECT e.vec_id, sizes.n,
         (SELECT md FROM m WHERE m.vec_id = e.vec_id AND m.other IS NOT DISTINCT FROM e.label) AS a,
         (SELECT min(md) FROM m WHERE m.vec_id = e.vec_id AND m.other IS DISTINCT FROM e.label) AS b
  FROM e JOIN sizes ON e.label IS NOT DISTINCT FROM sizes.label
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) > 1 THEN
         avg(CASE WHEN n <= 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette,
       (SELECT count(*) FROM sizes) AS cluster_count
FROM per
"""

CLUSTER_PROFILE_SQL = (
    "SELECT CAST(label AS INTEGER) AS cluster, count(*) AS size, ["
    + ", ".join(f"avg(CAST(embedding[{i}] AS DOUBLE))" for i in range(1, 65))
    + "] AS mean_embedding FROM embeddings WHERE embedding IS NOT NULL GROUP BY label"
)

EMBEDDING_MULTICLASS_METRICS_SQL = """
WITH p AS (
  SELECT CAST(label AS INTEGER) AS label,
         CAST(list_position(embedding[1:10], list_max(embedding[1:10])) - 1 AS INTEGER) AS prediction
  FROM embeddings
), cells AS (SELECT label, prediction, count(*) AS row_count FROM p GROUP BY 1, 2),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS ok FROM p),
cls AS (
  SELECT c, (SELECT count(*) FROM p WHERE label = c) AS actual,
         (SELECT count(*) FROM p WHERE prediction = c) AS predicted,
         (SELECT count(*) FROM p WHERE label = c AND prediction = c) AS tp
  FROM (SELECT DISTINCT label AS c FROM p)
), f AS (
  SELECT sum(actual * CASE WHEN tp = 0 THEN 0.0
                           ELSE 2.0 * (tp / predicted) * (tp / actual) / ((tp / predicted) + (tp / actual)) END)
         AS wf FROM cls
)
SELECT cells.*, n.ok / n.n AS accuracy, f.wf / n.n AS weighted_f1 FROM cells, n, f
"""

RATINGS_FILM_PAIRS_SQL = """
SELECT struct_pack(user_id := r.user_id, movie_id := r.movie_id, rating := r.rating, rated_at := r.rated_at) AS rating,
       struct_pack(movie_id := f.movie_id, title := f.title, genres := f.genres) AS film
FROM ratings r JOIN films f ON r.movie_id = f.movie_id
"""

RATING_ZSCORE_SQL = """
WITH s AS (SELECT avg(rating) AS m, stddev_samp(rating) AS sd FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, movie_id, rated_at, CAST(rating AS DOUBLE) AS rating,
       CASE WHEN sd <> 0 THEN (rating - m) / sd END AS zscore
FROM ratings, s WHERE rating IS NOT NULL
"""

RATINGS_PIVOT_SQL = """
WITH top AS (
  SELECT movie_id, row_number() OVER (ORDER BY n DESC, movie_id) AS slot
  FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id) ORDER BY n DESC, movie_id LIMIT 5
), firsts AS (
  SELECT user_id, slot, CAST(rating AS DOUBLE) AS rating
  FROM (SELECT r.*, t.slot, row_number() OVER (PARTITION BY r.user_id, r.movie_id ORDER BY rated_at, rating NULLS FIRST) AS k
        FROM ratings r JOIN top t ON r.movie_id = t.movie_id)
  WHERE k = 1
), users AS (SELECT DISTINCT user_id FROM ratings)
SELECT u.user_id,
       coalesce(max(rating) FILTER (WHERE slot = 1), 3.0) AS film_1,
       coalesce(max(rating) FILTER (WHERE slot = 2), 3.0) AS film_2,
       coalesce(max(rating) FILTER (WHERE slot = 3), 3.0) AS film_3,
       coalesce(max(rating) FILTER (WHERE slot = 4), 3.0) AS film_4,
       coalesce(max(rating) FILTER (WHERE slot = 5), 3.0) AS film_5
FROM users u LEFT JOIN firsts f ON u.user_id = f.user_id GROUP BY u.user_id
"""

FILM_GENRES_EXPLODE_SQL = """
SELECT movie_id, CAST(unnest(generate_series(0, len(g) - 1)) AS INTEGER) AS position, unnest(g) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS g FROM films)
"""

EMBEDDING_FEATURE_STATS_SQL = """
SELECT CAST(feature - 1 AS INT) AS feature, min(v) AS min, max(v) AS max, avg(v) AS mean,
       coalesce(var_samp(v), 0) AS variance
FROM (SELECT unnest(range(1, len(embedding) + 1)) AS feature, CAST(unnest(embedding) AS DOUBLE) AS v FROM embeddings)
WHERE v IS NOT NULL GROUP BY feature
"""

# Of wine samples written as text lines in which ids that are multiples of 50 can't be read.
WINE_TEXT_IMPORT_SQL = "SELECT * FROM wine_samples WHERE sample_id % 50 <> 0"
