"""Expected-result SQL (DuckDB dialect) for the streaming jobs' final results.

A bounded replay of a stream must end with these rows, whatever the
micro-batch sizes.
"""

from spendlens.plans.card_sql import MESSAGE_DECODE_SQL

PARSED_LOG_SQL = """
WITH p AS (
  SELECT partition, "offset", arrival, line, string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM txn_log
), v AS (
  SELECT *, len(parts) AS n, parts[1] AS f_id, parts[3] AS f_acct, parts[5] AS f_desc,
         coalesce(regexp_full_match(parts[1], '[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL, false) AS id_ok,
         CASE WHEN regexp_full_match(parts[2], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(parts[2], '%m/%d/%Y') AS DATE) END AS d,
         CASE WHEN regexp_full_match(parts[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(parts[4] AS DOUBLE) END AS a
  FROM p
), e AS (
  SELECT *, CASE WHEN n <> 5 THEN 'field_count' WHEN NOT id_ok THEN 'bad_id' WHEN d IS NULL THEN 'bad_date'
                 WHEN a IS NULL THEN 'bad_amount' END AS error
  FROM v
), parsed AS (
  SELECT partition, "offset", line,
         CASE WHEN id_ok THEN TRY_CAST(f_id AS BIGINT) END AS id,
         CASE WHEN error IS NULL THEN d END AS date,
         CASE WHEN error IS NULL THEN f_acct END AS account_number,
         CASE WHEN error IS NULL THEN a END AS amount,
         CASE WHEN error IS NULL THEN f_desc END AS description,
         error, arrival
  FROM e
), good AS (
  SELECT DISTINCT ON (partition, "offset") * FROM parsed WHERE error IS NULL
), windows AS (
  SELECT account_number,
         make_timestamp(epoch_us(arrival) // 10000000 * 10000000) AS window_start,
         make_timestamp(epoch_us(arrival) // 10000000 * 10000000 + 10000000) AS window_end,
         sum(amount) AS amount_sum, count(*) AS txn_count, sum(amount) / count(*) AS amount_mean
  FROM good GROUP BY 1, 2, 3
), state AS (
  SELECT account_number, sum(amount_sum) AS total_amount, sum(txn_count) AS txn_count,
         sum(amount_sum) / sum(txn_count) AS mean_amount, max(window_start) AS last_window_start,
         arg_max(amount_mean, window_start) AS last_window_mean
  FROM windows GROUP BY account_number
)
"""

PARSE_TRANSACTION_LOG_SQL = PARSED_LOG_SQL + """
SELECT partition, "offset", line, id, date, account_number, amount, description, error FROM parsed
"""

SPEND_ACCOUNT_WINDOWS_SQL = PARSED_LOG_SQL + "SELECT * FROM windows"

SPEND_ACCOUNT_STATE_SQL = PARSED_LOG_SQL + "SELECT * FROM state"

SPEND_ALERTS_SQL = PARSED_LOG_SQL + """
SELECT s.account_number, b.average_transaction AS historic_average, s.mean_amount, s.last_window_mean,
       coalesce(s.mean_amount - b.average_transaction > 2000, false) AS lifetime_alert,
       coalesce(s.last_window_mean - b.average_transaction > 2000, false) AS window_alert
FROM state s JOIN account_baseline b ON s.account_number = b.account_number
WHERE b.average_transaction IS NOT NULL
  AND (s.mean_amount - b.average_transaction > 2000 OR s.last_window_mean - b.average_transaction > 2000)
"""

SPEND_SPREES_SQL = PARSED_LOG_SQL + """
, before AS (
  SELECT *, lag(arrival) OVER (PARTITION BY account_number ORDER BY arrival) AS previous FROM good
), runs AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR arrival > previous + INTERVAL 60 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY account_number ORDER BY arrival) AS run
  FROM before
)
SELECT account_number, min(arrival) AS spree_start, max(arrival) AS spree_end, count(*) AS txn_count,
       sum(amount) AS total_amount
FROM runs GROUP BY account_number, run HAVING count(*) >= 3
"""

SPEND_FLAG_LARGE_SQL = PARSED_LOG_SQL + """
SELECT partition, "offset", id, account_number, amount FROM good WHERE amount > 4000
"""

STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(line, ' ')) AS word
      FROM (SELECT DISTINCT ON (partition, "offset") line FROM txn_log))
WHERE word <> '' GROUP BY word
"""

STREAM_GLOBAL_COUNT_SQL = "SELECT count(*) AS row_count FROM card_messages"

_DECODED = f"WITH decoded AS ({MESSAGE_DECODE_SQL})\n"

STREAM_CATEGORY_COUNT_SQL = _DECODED + "SELECT category, count(*) AS txn_count FROM decoded GROUP BY category"

STREAM_ARRIVAL_SUM_SQL = _DECODED + """
SELECT date_trunc('second', timestamp) AS second, sum(amt) AS amount_sum, count(*) AS txn_count
FROM decoded GROUP BY 1
"""

STREAM_SLIDING_WINDOW_SQL = _DECODED + """
, w AS (
  SELECT *, unnest(range((epoch_us(trans_time) - 30000000) // 18000000 + 1,
                         epoch_us(trans_time) // 18000000 + 1)) AS k
  FROM decoded WHERE trans_time IS NOT NULL
), r AS (
  SELECT k, amt, count(*) OVER (PARTITION BY k) AS txn_count,
         row_number() OVER (PARTITION BY k ORDER BY trans_time, partition, "offset") AS rn
  FROM w
)
SELECT make_timestamp(k * 18000000) AS window_start, make_timestamp(k * 18000000 + 30000000) AS window_end,
       amt AS first_amount, txn_count
FROM r WHERE rn = 1 ORDER BY window_start
"""

STREAM_HOLDER_JOIN_SQL = _DECODED + """
SELECT d.partition, d."offset", d.cc_num, d.trans_num, d.amt, h.gender, h.city, h.state, h.job
FROM decoded d JOIN card_holders h ON d.cc_num = h.cc_num
"""

MESSAGE_OFFSET_LEDGER_SQL = 'SELECT partition, max("offset") AS "offset" FROM card_messages GROUP BY partition'

MESSAGE_RESUME_OFFSETS_SQL = """
SELECT 'card-txns' AS topic, CAST(p.range AS INTEGER) AS partition, coalesce(l.o + 1, -2) AS start_offset
FROM range(8) p
LEFT JOIN (SELECT partition, max("offset") AS o FROM card_messages
           WHERE timestamp < TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY partition) l
  ON l.partition = p.range
"""

STREAM_FILE_APPEND_SQL = """
SELECT cc_num AS card_number, trans_num AS transaction_id,
       CASE WHEN regexp_full_match(trans_date || ' ' || trans_time,
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trans_date || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') END AS transaction_time,
       category, merchant, amt AS amount, is_fraud
FROM card_txns
"""
