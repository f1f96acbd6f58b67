"""Independent SQL (DuckDB dialect) for the rule-side results, which plain SQL states exactly.

Each input table is a view under its own name. The SQL reads the raw tables and shares
none of the Spark jobs' code; tests compare the two.
"""

# The rule table read at start: source tables listed exactly once, first five columns.
RULE_PRELOAD_SQL = """
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key
FROM rule_snapshot
WHERE source_table IN (SELECT source_table FROM rule_snapshot GROUP BY source_table HAVING count(*) = 1)
"""

# Rule events, one per seq, with the rule they carry.
RULE_CHANGE_LOG_SQL = """
WITH m AS (SELECT DISTINCT seq, value FROM rule_messages),
e AS (
  SELECT seq, json_extract_string(value, '$.op') AS op,
         CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
              ELSE json_extract(value, '$.after') END AS r,
         json_extract(value, '$.before') AS b
  FROM m)
SELECT seq, op,
       json_extract_string(r, '$.source_table') AS source_table,
       json_extract_string(r, '$.sink_table') AS sink_table,
       json_extract_string(r, '$.sink_family') AS sink_family,
       json_extract_string(r, '$.sink_columns') AS sink_columns,
       json_extract_string(r, '$.sink_row_key') AS sink_row_key,
       json_extract_string(b, '$.source_table') AS before_source_table,
       json_extract_string(b, '$.sink_table') AS before_sink_table
FROM e
"""

_TOUCHES = """
ev AS ({log}),
t AS (
  SELECT source_table, seq, 1 AS step, 'set' AS kind, sink_table, sink_family, sink_columns, sink_row_key
  FROM ev WHERE op IS DISTINCT FROM 'd'
  UNION ALL
  SELECT source_table, seq, 0, 'remove', NULL, NULL, NULL, NULL FROM ev WHERE op = 'd'
  UNION ALL
  SELECT before_source_table, seq, 0, 'remove', NULL, NULL, NULL, NULL
  FROM ev WHERE coalesce(op NOT IN ('r', 'c', 'd'), true) AND before_source_table IS NOT NULL
  {preload}
)
"""

_PRELOAD_TOUCHES = f"""
  UNION ALL
  SELECT source_table, NULL, 1, 'set', sink_table, sink_family, sink_columns, sink_row_key
  FROM ({RULE_PRELOAD_SQL}) p
"""

# The rule feed folded on its own: the last touch of each source table, if a set.
RULE_STATE_SQL = "WITH " + _TOUCHES.format(log=RULE_CHANGE_LOG_SQL, preload="") + """
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, seq FROM t
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY seq DESC NULLS LAST, step DESC) = 1
    AND kind = 'set'
"""

# The same fold starting from the preloaded rules.
RULE_PRELOAD_FALLBACK_SQL = "WITH " + _TOUCHES.format(log=RULE_CHANGE_LOG_SQL, preload=_PRELOAD_TOUCHES) + """
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, seq FROM t
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY seq DESC NULLS LAST, step DESC) = 1
    AND kind = 'set'
"""

# Validity range of every rule version.
RULE_VERSIONS_SQL = "WITH " + _TOUCHES.format(log=RULE_CHANGE_LOG_SQL, preload=_PRELOAD_TOUCHES) + """,
v AS (
  SELECT *, lead(seq) OVER (PARTITION BY source_table ORDER BY seq NULLS FIRST, step) AS valid_to FROM t)
SELECT seq AS valid_from, valid_to, source_table, sink_table, sink_family, sink_columns, sink_row_key
FROM v WHERE kind = 'set'
"""

# Sink tables fed by two or more source tables at the end.
SHARED_SINK_TABLES_SQL = f"""
WITH s AS ({RULE_PRELOAD_FALLBACK_SQL})
SELECT sink_table, list_sort(list(DISTINCT source_table)) AS source_tables,
       list_sort(list(DISTINCT sink_row_key) FILTER (WHERE sink_row_key IS NOT NULL)) AS row_keys
FROM s GROUP BY sink_table HAVING count(DISTINCT source_table) >= 2
"""

RULE_CDC_SOURCE_SQL = """
SELECT DISTINCT seq, json_extract_string(value, '$.op') AS op, value FROM rule_messages
"""

RULE_FEED_TAP_SQL = """
SELECT DISTINCT 'flink_cdc>>>' AS label, seq, value AS text FROM rule_messages
"""

ORACLE_SQL = {
    "rule_jdbc_preload": RULE_PRELOAD_SQL,
    "rule_change_log": RULE_CHANGE_LOG_SQL,
    "rule_state": RULE_STATE_SQL,
    "rule_preload_fallback": RULE_PRELOAD_FALLBACK_SQL,
    "rule_versions": RULE_VERSIONS_SQL,
    "shared_sink_tables": SHARED_SINK_TABLES_SQL,
    "rule_cdc_source": RULE_CDC_SOURCE_SQL,
    "rule_feed_tap": RULE_FEED_TAP_SQL,
}
