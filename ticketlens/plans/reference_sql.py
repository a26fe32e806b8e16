"""Building blocks for the DuckDB reference queries.

They restate the cleaning rules in DuckDB's SQL dialect, independently of
the Spark expressions, over views named after the tables.
"""

from ticketlens.schema import REPO_CODES

# First field A..Z above 0 of a raw repository element, as a one-entry map.
_FIRST_POSITIVE = " ".join(f"WHEN e.{c} > 0 THEN MAP {{'{c}': e.{c}}}" for c in REPO_CODES)

# Space-separated words, each with its first character upper-cased.
def _initcap(expr: str) -> str:
    return f"array_to_string(list_transform(string_split({expr}, ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


CLEAN_ID = """CASE
      WHEN regexp_full_match({c}, '\\s*[+-]?\\d+(\\.\\d*)?\\s*')
        THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?\\d+)', 1) AS INTEGER)
      WHEN regexp_full_match({c}, '\\s*[+-]?\\.\\d+\\s*') THEN 0
    END"""

CLEAN_DATE = """CASE
      WHEN regexp_full_match(date, '(?s)\\s*\\d{{4}}(-\\d{{1,2}}(-\\d{{1,2}}([T ].*)?)?)?\\s*')
        THEN TRY_CAST(
          regexp_extract(date, '^\\s*(\\d{{4}})', 1) || '-'
          || lpad(coalesce(nullif(regexp_extract(date, '^\\s*\\d{{4}}-(\\d{{1,2}})', 1), ''), '1'), 2, '0') || '-'
          || lpad(coalesce(nullif(regexp_extract(date, '^\\s*\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), ''), '1'), 2, '0')
          AS DATE)
    END""".format()

CLEAN_HOURS = """abs(TRY_CAST(nullif(regexp_extract(num_hours,
      '^\\s*([+-]?(?:(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?|NaN|Infinity))[fFdD]?\\s*$', 1), '') AS FLOAT))"""

CLEAN_FLAG = "lower(completed) IN ('yes', 'true', 'yes' || chr(10), 'true' || chr(10))"

CLEAN_NAME = f"CASE WHEN engineer IS NOT NULL THEN {_initcap('lower(engineer)')} END"

CLEAN_LINES = f"""CASE WHEN len(lines_per_repo) > 0 THEN
      list_filter(list_transform(lines_per_repo, lambda e: CASE {_FIRST_POSITIVE} END), lambda m: m IS NOT NULL)
    END"""

# The clean ticket table as a CTE named clean, with the raw id text kept as
# jira_ticket_id_raw and each row's entries as a list of (repo, lines).
CLEAN_TICKETS_CTE = f"""clean AS (
  SELECT
    jira_ticket_id AS jira_ticket_id_raw,
    {CLEAN_ID.format(c='jira_ticket_id')} AS jira_ticket_id,
    {CLEAN_DATE} AS date,
    {CLEAN_FLAG} AS completed,
    {CLEAN_ID.format(c='num_slack_messages')} AS num_slack_messages,
    {CLEAN_HOURS} AS num_hours,
    {CLEAN_NAME} AS engineer,
    ticket_description,
    KPIs,
    {CLEAN_LINES} AS lines_per_repo
  FROM tickets
),
entries AS (
  SELECT c.*, map_keys(m)[1] AS repo, map_values(m)[1] AS lines
  FROM clean c, unnest(c.lines_per_repo) AS u(m)
),
kpis AS (
  SELECT c.*, k.initiative AS initiative, k.new_revenue AS new_revenue
  FROM clean c, unnest(c.KPIs) AS u(k)
)"""


def with_clean(select: str, *ctes: str) -> str:
    """A full query over the cleaned views ``clean``, ``entries`` and
    ``kpis``, plus any further ``name AS (...)`` definitions."""
    more = "".join(f",\n{c}" for c in ctes)
    return f"WITH {CLEAN_TICKETS_CTE}{more}\n{select}"


def roster_key_sql(expr: str) -> str:
    """The roster name key: trimmed, inner spaces single, lower-cased."""
    return f"lower(regexp_replace(trim({expr}), ' +', ' ', 'g'))"


CLEAN_COLUMN_LIST = (
    "jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer, "
    "ticket_description, KPIs, lines_per_repo"
)


# --- the landed feed ----------------------------------------------------------

# True when the payload is valid JSON whose top level is an object.
FEED_GOOD = "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"


def _feed_scalar(field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE json_type(payload, {path}) WHEN 'VARCHAR' THEN json_extract_string(payload, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(payload, {path})::VARCHAR END"
    )


_KPI_SHAPE = '[{"initiative": "VARCHAR", "new_revenue": "DOUBLE"}]'
_LINES_SHAPE = '["MAP(VARCHAR, BIGINT)"]'

# Raw ticket fields parsed from an object payload, as columns named like the
# tickets table.
FEED_FIELDS = ",\n    ".join(
    [f"{_feed_scalar(c)} AS {c}" for c in ("jira_ticket_id", "date", "completed", "num_slack_messages", "num_hours", "engineer", "ticket_description")]
    + [
        f"json_transform(json_extract(payload, '$.KPIs'), '{_KPI_SHAPE}') AS KPIs",
        f"json_transform(json_extract(payload, '$.lines_per_repo'), '{_LINES_SHAPE}') AS lines_per_repo",
    ]
)

# Map elements keep their smallest key with a value above 0.
_POSITIVE = "list_sort(list_filter(map_entries(m), lambda e: e.value > 0))"
CLEAN_MAP_LINES = f"""CASE WHEN len(lines_per_repo) > 0 THEN
      list_filter(list_transform(lines_per_repo, lambda m:
        CASE WHEN len({_POSITIVE}) > 0 THEN map_from_entries([{_POSITIVE}[1]]) END), lambda m: m IS NOT NULL)
    END"""

# Distinct object lines of the feed, cleaned, as CTEs feed_lines and
# feed_clean (file_name, line_no and the nine clean columns).
FEED_CLEAN_CTE = f"""feed_lines AS (
  SELECT file_name, line_no, min(arrived_at) AS first_arrived_at, min(payload) AS payload
  FROM ticket_feed WHERE {FEED_GOOD} GROUP BY file_name, line_no
),
feed_raw AS (
  SELECT file_name, line_no, first_arrived_at,
    {FEED_FIELDS}
  FROM feed_lines
),
feed_clean AS (
  SELECT file_name, line_no, first_arrived_at,
    {CLEAN_ID.format(c='jira_ticket_id')} AS jira_ticket_id,
    {CLEAN_DATE} AS date,
    {CLEAN_FLAG} AS completed,
    {CLEAN_ID.format(c='num_slack_messages')} AS num_slack_messages,
    {CLEAN_HOURS} AS num_hours,
    {CLEAN_NAME} AS engineer,
    ticket_description,
    KPIs,
    {CLEAN_MAP_LINES} AS lines_per_repo
  FROM feed_raw
)"""


def with_feed(select: str) -> str:
    """A full query over the CTEs ``feed_lines``, ``feed_raw`` and ``feed_clean``."""
    return f"WITH {FEED_CLEAN_CTE}\n{select}"
