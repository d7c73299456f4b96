"""Expected-result SQL (DuckDB dialect) stating what the card jobs return."""

MERCHANT_TXN_COUNTS_SQL = "SELECT merchant, count(*) AS txn_count FROM card_txns GROUP BY merchant"

DAILY_DISTINCT_MERCHANTS_SQL = """
SELECT trans_date, count(DISTINCT merchant) + max(CASE WHEN merchant IS NULL THEN 1 ELSE 0 END)
       AS distinct_merchants
FROM card_txns GROUP BY trans_date
"""

CARD_AMOUNT_SUMMARY_SQL = """
SELECT count(*) AS row_count, count(amt) AS amount_count, sum(amt) AS amount_sum, avg(amt) AS amount_mean,
       max(amt) AS amount_max
FROM card_txns
"""

FIRST_TXN_PER_CARD_SQL = """
SELECT cc_num, unix_time AS first_unix_time, trans_num AS first_trans_num, amt AS first_amount
FROM (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS r FROM card_txns)
WHERE r = 1
"""

TOP_MERCHANTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant) AS INTEGER) AS rank, merchant, total_amount
FROM (SELECT merchant, sum(amt) AS total_amount FROM card_txns
      WHERE merchant IS NOT NULL AND amt IS NOT NULL GROUP BY merchant)
ORDER BY total_amount DESC, merchant LIMIT 5
"""

CATEGORY_SETS_SQL = """
SELECT cc_num, c AS categories, CAST(len(c) AS INTEGER) AS category_count, list_contains(c, 'travel') AS has_travel
FROM (SELECT cc_num,
             list_reverse_sort(coalesce(list(DISTINCT category) FILTER (WHERE category IS NOT NULL), [])) AS c
      FROM card_txns GROUP BY cc_num)
"""

HISTORY_DEDUPE_SQL = "SELECT DISTINCT * FROM card_txns"

CATEGORY_INDEX_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS DOUBLE) AS category_index
FROM (SELECT category, count(*) AS n FROM card_txns WHERE category IS NOT NULL GROUP BY category)
"""

FIXED_CATEGORY_CODES_SQL = """
SELECT category,
       CAST(coalesce(list_position(['beauty_care', 'dining_out', 'family_pets', 'fuel_transit', 'grocery_online',
                                    'grocery_store', 'household', 'leisure', 'misc_online', 'misc_store',
                                    'retail_online', 'retail_store', 'travel', 'wellness'], category) - 1, 14)
            AS DOUBLE) AS code
FROM (SELECT DISTINCT category FROM card_txns)
"""

HOLDER_NORMALIZE_SQL = """
SELECT cc_num,
       array_to_string(list_transform(string_split(trim(first), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')
       || ' ' ||
       array_to_string(list_transform(string_split(trim(last), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS full_name,
       lower(trim(first)) AS name_key,
       string_split(street, ' ')[1] AS street_number,
       array_to_string(list_transform(string_split(job, ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')
         AS job_caps
FROM card_holders
"""

HOLDER_FILTER_SQL = """
SELECT cc_num, job, state FROM card_holders
WHERE coalesce(contains(lower(job), 'engineer'), false) OR coalesce(state IN ('CA', 'NY', 'TX'), false)
"""

ENRICH_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trans_date || ' ' || trans_time,
                                        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(trans_date || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM card_txns
), j AS (
  SELECT t.*, h.lat AS hlat, h.long AS hlong, h.dob AS dob
  FROM t JOIN card_holders h ON t.cc_num = h.cc_num
), d AS (
  SELECT *, pow(sin(radians(merch_lat - hlat) / 2), 2)
            + cos(radians(hlat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - hlong) / 2), 2) AS a
  FROM j
)
SELECT cc_num, trans_num, ts AS trans_time, category, merchant, amt, merch_lat, merch_long,
       round(6371.0 * 2 * atan2(sqrt(a), sqrt(1 - a)), 2) AS distance,
       CAST(trunc(datediff('day', CAST(dob AS DATE), DATE '2026-04-01') / 365.0) AS INTEGER) AS age,
       is_fraud
FROM d
"""

_RULE = "(SELECT *, CASE WHEN amt > 300 THEN 1.0 ELSE 0.0 END AS prediction FROM card_txns WHERE amt IS NOT NULL)"

RULE_CONFUSION_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE is_fraud <> 1 AND prediction <> 1) AS tn,
         count(*) FILTER (WHERE is_fraud <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE is_fraud = 1 AND prediction <> 1) AS fn
  FROM {_RULE}
)
SELECT tp, tn, fp, fn,
       tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS precision, tn / nullif(tn + fn, 0) AS npv,
       fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr, fp / nullif(fp + tp, 0) AS fdr,
       (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
         / nullif(sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM c
"""

MISCLASSIFIED_SQL = f"SELECT trans_num, cc_num, amt, is_fraud, prediction FROM {_RULE} WHERE prediction <> is_fraud"

_CURVE = """
WITH s AS (
  SELECT amt AS t, count(*) FILTER (WHERE is_fraud = 1) AS tp, count(*) FILTER (WHERE is_fraud <> 1) AS fp
  FROM card_txns WHERE amt IS NOT NULL GROUP BY amt
), tot AS (SELECT sum(tp) AS P, sum(fp) AS N FROM s),
c AS (
  SELECT t, tp, fp, sum(tp) OVER (ORDER BY t DESC) AS ctp, sum(fp) OVER (ORDER BY t DESC) AS cfp FROM s
)
"""

THRESHOLD_CURVES_SQL = _CURVE + """
, pr AS (SELECT t, ctp / (ctp + cfp) AS p, CASE WHEN P > 0 THEN ctp / P END AS r FROM c, tot)
SELECT t AS threshold, p AS precision, r AS recall,
       CASE WHEN p = 0 AND r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1,
       CASE WHEN p = 0 AND r = 0 THEN 0.0 ELSE 1.25 * p * r / (0.25 * p + r) END AS f0_5
FROM pr
"""

AREA_UNDER_CURVES_SQL = _CURVE + """
, pts AS (
  SELECT t, ctp, cfp, ctp / (ctp + cfp) AS prec FROM c
), seq AS (
  SELECT *, lag(ctp) OVER (ORDER BY t DESC) AS pctp, lag(cfp) OVER (ORDER BY t DESC) AS pcfp,
         lag(prec) OVER (ORDER BY t DESC) AS pprec, first_value(prec) OVER (ORDER BY t DESC) AS top
  FROM pts
)
SELECT CASE WHEN P > 0 AND N > 0 THEN
         sum((cfp - coalesce(pcfp, 0)) / N * (ctp + coalesce(pctp, 0)) / P / 2) END AS auc_roc,
       CASE WHEN P > 0 AND N > 0 THEN
         sum((ctp - coalesce(pctp, 0)) / P * (prec + coalesce(pprec, top)) / 2) END AS auc_pr
FROM seq, tot GROUP BY P, N
"""

_VALID_JSON = "(value IS NOT NULL AND ltrim(value) LIKE '{%' AND json_valid(value))"
_FIELDS = ["cc_num", "first", "last", "trans_num", "trans_time", "category", "merchant", "amt", "merch_lat",
           "merch_long"]
_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field(f: str) -> str:
    raw = f"CASE WHEN {_VALID_JSON} THEN json_extract_string(value, '$.{f}') END"
    if f == "trans_time":
        return (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
                f" THEN try_strptime({raw}, '%Y-%m-%d %H:%M:%S') END AS {f}")
    if f in ("amt", "merch_lat", "merch_long"):
        return f"CASE WHEN regexp_matches(trim({raw}), {_NUM}) THEN TRY_CAST(trim({raw}) AS DOUBLE) END AS {f}"
    return f"{raw} AS {f}"


MESSAGE_DECODE_SQL = (
    "SELECT partition, \"offset\", timestamp, " + ", ".join(_field(f) for f in _FIELDS)
    + " FROM (SELECT DISTINCT ON (partition, \"offset\") * FROM card_messages)"
)

PARSE_MODES_KEEP_SQL = (
    "SELECT " + ", ".join(f"CASE WHEN {_VALID_JSON} THEN json_extract_string(value, '$.{f}') END AS {f}"
                          for f in _FIELDS)
    + f", CASE WHEN NOT coalesce({_VALID_JSON}, false) THEN value END AS corrupt_record FROM card_messages"
)

QUARANTINE_SQL = (
    "SELECT partition, \"offset\", value FROM (SELECT DISTINCT ON (partition, \"offset\") * FROM card_messages) "
    f"WHERE NOT coalesce({_VALID_JSON}, false)"
)

CARD_VELOCITY_WINDOWS_SQL = """
SELECT cc_num, trans_num, unix_time, amt,
       count(*) OVER w AS txn_count_1h, coalesce(sum(amt) OVER w, 0.0) AS amount_sum_1h
FROM (SELECT DISTINCT cc_num, trans_num, unix_time, amt FROM card_txns)
WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
"""

COMPROMISED_MERCHANTS_SQL = """
WITH first_fraud AS (SELECT cc_num, min(unix_time) AS fraud_time FROM card_txns WHERE is_fraud = 1 GROUP BY cc_num)
SELECT merchant, count(DISTINCT t.cc_num) AS card_count,
       count(DISTINCT t.cc_num) FILTER (WHERE exposed) AS exposed_count,
       count(DISTINCT t.cc_num) FILTER (WHERE exposed) / count(DISTINCT t.cc_num) AS exposed_share
FROM (SELECT merchant, c.cc_num,
             is_fraud = 0 AND unix_time < fraud_time AND unix_time >= fraud_time - 30 * 86400 AS exposed
      FROM card_txns c LEFT JOIN first_fraud f ON c.cc_num = f.cc_num WHERE merchant IS NOT NULL) t
GROUP BY merchant
"""

MERCHANT_DISTANCE_OUTLIERS_SQL = """
WITH d AS (
  SELECT t.cc_num, trans_num, is_fraud,
         2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) AS distance
  FROM (SELECT t.cc_num, trans_num, is_fraud,
               pow(sin(radians(merch_lat - h.lat) / 2), 2)
               + cos(radians(h.lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - h.long) / 2), 2) AS a
        FROM (SELECT DISTINCT * FROM card_txns) t JOIN card_holders h ON t.cc_num = h.cc_num) t
  WHERE a IS NOT NULL
), m AS (SELECT cc_num, quantile_cont(distance, 0.5) AS median_distance FROM d GROUP BY cc_num)
SELECT d.cc_num, trans_num, distance, median_distance, is_fraud
FROM d JOIN m ON d.cc_num = m.cc_num WHERE distance > 3 * median_distance
"""

CARD_ALERT_HISTORY_SQL = f"""
SELECT m.partition, m."offset", CAST(row_number() OVER latest AS INT) AS position, m.cc_num, m.amt AS alert_amt,
       t.trans_num, t.unix_time, t.merchant, t.amt, t.is_fraud
FROM ({MESSAGE_DECODE_SQL}) m JOIN (SELECT DISTINCT ON (trans_num) * FROM card_txns) t
  ON m.cc_num = t.cc_num AND t.unix_time < epoch(m.trans_time)
WHERE m.amt > 300
WINDOW latest AS (PARTITION BY m.partition, m."offset" ORDER BY t.unix_time DESC, t.trans_num)
QUALIFY position <= 5
"""
