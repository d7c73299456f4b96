"""Expected-result SQL (DuckDB dialect) for the metadata-driven load jobs."""

from spendlens.plans.card_sql import _VALID_JSON

WORKFLOW_STEPS_SQL = """
WITH r AS (
  SELECT * FROM workflow_meta WHERE work_flow = 'card_daily' AND comp_name IS NOT NULL AND seq_id IS NOT NULL
), p AS (
  SELECT seq_id, comp_name, comp_param, arg_max(comp_value, pk_id) AS comp_value
  FROM r GROUP BY seq_id, comp_name, comp_param
)
SELECT seq_id, comp_name, map_from_entries(list(struct_pack(k := comp_param, v := comp_value))) AS params
FROM p GROUP BY seq_id, comp_name ORDER BY seq_id, comp_name
"""

AUDIT_LATEST_RUN_SQL = """
SELECT a.* FROM run_audit a
JOIN (SELECT work_flow, max(etl_time_stamp) AS m FROM run_audit GROUP BY work_flow) l
  ON a.work_flow = l.work_flow AND a.etl_time_stamp = l.m
"""

CARD_DAILY_PARTITION_LOAD_SQL = """
SELECT t.cc_num, t.trans_num, t.category, t.merchant, t.amt, h.state AS holder_state, '20260115' AS load_date
FROM card_txns t LEFT JOIN card_holders h ON t.cc_num = h.cc_num
WHERE t.trans_date = '2026-01-15' AND t.amt IS NOT NULL
"""

# Of ledger lines by business date, of which those with an id that is a multiple of 100 can't be read.
LEDGER_BACKFILL_SQL = """
SELECT id, account.number AS account_number, amount, description, strftime(d, '%Y%m%d') AS load_date
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS d FROM ledger)
WHERE d IS NOT NULL AND (id IS NULL OR id % 100 <> 0)
"""

_COLUMNS = ["id", "work_flow", "bus_date", "source_count", "target_count", "run_seconds", "etl_time_stamp"]


def _cell(c: str) -> str:
    text = f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c == "etl_time_stamp" else f"CAST({c} AS VARCHAR)"
    escaped = f"coalesce({text}, '')"
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("''", "&#39;")):
        escaped = f"replace({escaped}, '{raw}', '{entity}')"
    return f"'<td style=background-color:rgb(242,242,242)>' || {escaped} || '</td>'"


_HEADER = "<tr>" + "".join(f"<th style=background-color:rgb(0,161,234)>{c}</th>" for c in _COLUMNS) + "</tr>"
_ROW = "'<tr>' || " + " || ".join(_cell(c) for c in _COLUMNS) + " || '</tr>'"
_LATEST = f"({AUDIT_LATEST_RUN_SQL})"

REPORT_HTML_ROWS_SQL = f"""
SELECT 0 AS line_no, '{_HEADER}' AS html
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS line_no, {_ROW} AS html FROM {_LATEST}
"""

REPORT_OUTBOX_SQL = f"""
WITH latest AS {_LATEST},
bodies AS (
  SELECT work_flow, max(bus_date) AS bd,
         '{_HEADER}' || chr(10) || string_agg({_ROW}, chr(10) ORDER BY id) AS body
  FROM latest GROUP BY work_flow
), subjects AS (
  SELECT work_flow, arg_max(comp_value, pk_id) AS s FROM workflow_meta WHERE comp_param = 'subject' GROUP BY work_flow
), recipients AS (
  SELECT work_flow, replace(comp_value, '"', '') AS recipient FROM workflow_meta
  WHERE comp_param = 'recipient' AND comp_value IS NOT NULL AND replace(comp_value, '"', '') <> ''
)
SELECT r.work_flow, r.recipient,
       coalesce(replace(replace(s.s, '"', ''), '${{bus_date}}', b.bd), r.work_flow || ' load report') AS subject,
       replace(b.body, '"', '') AS body
FROM recipients r JOIN bodies b ON r.work_flow = b.work_flow LEFT JOIN subjects s ON r.work_flow = s.work_flow
"""

DELIMITED_ROUND_TRIP_SQL = "SELECT * FROM workflow_meta"

AUDIT_JDBC_EXTRACT_SQL = "SELECT * FROM run_audit"

_SCHEMA_FIELDS = ["cc_num", "first", "last", "trans_num", "trans_time", "category", "merchant", "amt", "merch_lat",
                  "merch_long"]


def _typed(f: str) -> str:
    raw = f"CASE WHEN {_VALID_JSON} THEN json_extract_string(value, '$.{f}') END"
    if f == "trans_time":
        return (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
                f" THEN try_strptime({raw}, '%Y-%m-%d %H:%M:%S') END AS {f}")
    return f"{raw} AS {f}"


STREAM_SOURCE_VIEW_SQL = "SELECT " + ", ".join(_typed(f) for f in _SCHEMA_FIELDS) + " FROM card_messages"
