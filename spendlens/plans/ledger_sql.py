"""Expected-result SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant runs over views named after the raw tables and is used by
the tests to check the Spark jobs row for row.
"""

# The cleaned ledger, as a common table expression reused below.
CLEANED_LEDGER_SQL = """
WITH cleaned AS (
  SELECT id,
         account.number AS account_number,
         account.first_name AS first_name,
         account.last_name AS last_name,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
         amount,
         coalesce(description, 'Unknown') AS description
  FROM ledger
  WHERE NOT (id IS NULL AND account IS NULL AND date IS NULL AND amount IS NULL AND description IS NULL)
    AND (amount <> 0 OR coalesce(description, 'Unknown') = 'Unknown')
)
"""

CLEAN_TRANSACTIONS_SQL = CLEANED_LEDGER_SQL + "SELECT * FROM cleaned"

ROLLING_AVERAGE_SQL = CLEANED_LEDGER_SQL + """
SELECT *, avg(amount) OVER (PARTITION BY account_number ORDER BY date NULLS FIRST, id NULLS FIRST
                            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_average
FROM cleaned
"""

ACCOUNT_PROFILE_SQL = """
SELECT account.number AS account_number,
       avg(amount) AS average_transaction,
       sum(amount) AS total_transactions,
       count(amount) AS number_of_transactions,
       max(amount) AS max_transaction,
       min(amount) AS min_transaction,
       stddev_samp(amount) AS stddev_amount,
       coalesce(list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)), []) AS unique_descriptions
FROM ledger
GROUP BY account.number
"""

ACCOUNT_TOTALS_SQL = CLEANED_LEDGER_SQL + """
SELECT account_number, avg(amount) AS mean_amount, sum(amount) AS total_amount,
       count(*) AS transaction_count, max(amount) AS max_amount
FROM cleaned GROUP BY account_number
"""

ACCOUNT_DIRECTORY_SQL = """
SELECT DISTINCT account.first_name || ' ' || account.last_name AS full_name, account.number AS account_number
FROM ledger WHERE account IS NOT NULL
"""

MONTHLY_ACTIVITY_SQL = CLEANED_LEDGER_SQL + """
SELECT account_number, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS total_amount,
       CAST(max(date) - min(date) AS INTEGER) AS active_span_days
FROM cleaned WHERE date IS NOT NULL GROUP BY 1, 2
"""

RUNNING_AVERAGE_SQL = CLEANED_LEDGER_SQL + """
SELECT id, account_number, date, amount,
       avg(amount) OVER (PARTITION BY account_number ORDER BY date NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_average
FROM cleaned
"""

EVENT_SEQUENCE_SQL = CLEANED_LEDGER_SQL + """
SELECT id, account_number, date, amount,
       CAST(row_number() OVER w AS INTEGER) AS position,
       lag(amount) OVER w AS previous_amount,
       lead(amount) OVER w AS next_amount,
       first_value(description) OVER w AS first_description
FROM cleaned
WINDOW w AS (PARTITION BY account_number ORDER BY date NULLS FIRST, id NULLS FIRST)
"""

SLIDING_MEAN_SQL = CLEANED_LEDGER_SQL + """
, numbered AS (
  SELECT row_number() OVER (ORDER BY date, id NULLS FIRST) AS p, amount FROM cleaned WHERE date IS NOT NULL
), runs AS (
  SELECT p, avg(amount) OVER (ORDER BY p ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS mean_amount,
         count(*) OVER () AS n
  FROM numbered
)
SELECT p AS start_position, p + 2 AS end_position, mean_amount FROM runs WHERE p + 2 <= n
"""

TIME_BUCKETS_SQL = CLEANED_LEDGER_SQL + """
, b AS (
  SELECT account_number,
         floor((epoch(CAST(date AS TIMESTAMP)) - 900) / 2592000) AS k
  FROM cleaned WHERE date IS NOT NULL
)
SELECT account_number,
       make_timestamp(CAST((k * 2592000 + 900) * 1000000 AS BIGINT)) AS bucket_start,
       make_timestamp(CAST(((k + 1) * 2592000 + 900) * 1000000 AS BIGINT)) AS bucket_end,
       count(*) AS row_count
FROM b GROUP BY account_number, k
"""

BASELINE_REFRESH_SQL = CLEANED_LEDGER_SQL + """
, fresh AS (
  SELECT account_number, avg(amount) AS a FROM cleaned
  WHERE account_number IS NOT NULL GROUP BY account_number
)
SELECT coalesce(f.account_number, b.account_number) AS account_number,
       coalesce(f.a, b.average_transaction) AS average_transaction
FROM fresh f FULL OUTER JOIN account_baseline b ON f.account_number = b.account_number
"""

LEDGER_TOTALS_SQL = CLEANED_LEDGER_SQL + """
, entries AS (
  SELECT account_number, count(*) AS n, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS inflows,
         sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS outflows
  FROM cleaned WHERE account_number IS NOT NULL GROUP BY account_number
)
SELECT coalesce(b.category, 'unknown') AS category, count(*) AS account_count,
       sum(coalesce(n, 0)) AS entry_count,
       sum(coalesce(opening_balance, 0) + coalesce(inflows, 0) - coalesce(outflows, 0)) AS total_balance,
       sum(coalesce(inflows, 0)) AS total_inflows, sum(coalesce(outflows, 0)) AS total_outflows
FROM bank_accounts b FULL OUTER JOIN entries e ON b.account_number = e.account_number
GROUP BY 1
"""
