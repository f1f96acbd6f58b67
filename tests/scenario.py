"""Small in-test logs. All rows are made up for the tests."""

from __future__ import annotations

import json

from dimsync.plans.replay import SyncLog
from dimsync.sources.tables import CHANGE_MESSAGES_SCHEMA, RULE_MESSAGES_SCHEMA, STORED_CELL_SCHEMA

RULE_TABLE_DDL = ("source_table string, sink_table string, sink_family string, sink_columns string, "
                  "sink_row_key string, rule_note string")


def rule(source, sink, family, columns, key):
    return {"source_table": source, "sink_table": sink, "sink_family": family,
            "sink_columns": columns, "sink_row_key": key}


def rule_event(op, before=None, after=None):
    return json.dumps({"before": before, "after": after, "op": op})


def make_log(spark, rows, rule_events=(), preload=(), cells=()) -> SyncLog:
    """rows: (seq, payload text or bytes or None); rule_events: (seq, json text);
    preload: rule tuples; cells: (sink_table, row_key, family, qualifier, value)."""
    msgs = []
    for seq, payload in rows:
        if isinstance(payload, str):
            payload = payload.encode("utf-8")
        msgs.append((seq, seq % 12, None, payload, None))
    cm = spark.createDataFrame(msgs, CHANGE_MESSAGES_SCHEMA)
    rm = spark.createDataFrame([(s, v, None) for s, v in rule_events], RULE_MESSAGES_SCHEMA)
    rt = spark.createDataFrame([tuple(r) + (None,) for r in preload], RULE_TABLE_DDL)
    dc = spark.createDataFrame([tuple(c) + (None,) for c in cells], STORED_CELL_SCHEMA)
    return SyncLog(cm, rt, rm, dc)


STAFF = rule("staff", "dim_staff", "info", "id,name,pay", "id")
TEAM = rule("team", "dim_team", "info", "id,name", "id")
TEAM2 = rule("team", "dim_team", "info", "id,name,city", "id")
SECTOR = rule("sector", "dim_sector", "info", "id,name", "id")

# The timeline of the golden scenario: seq, feed, payload.
GOLDEN = [
    (1, "rule", rule_event("r", after=STAFF)),
    (2, "row", '{"table":"staff","type":"bootstrap-start","data":{}}'),
    (3, "row", '{"table":"team","type":"bootstrap-insert","data":{"id":10,"name":"Risk","city":"Oslo"}}'),
    (4, "rule", rule_event("r", after=TEAM)),
    (5, "row", '{"table":"staff","type":"bootstrap-insert","data":{"id":1,"name":"A","pay":12345678.91,"desk":"x"}}'),
    (6, "row", '{"table":"staff","type":"bootstrap-complete","data":{}}'),
    (7, "row", '{"table":"staff","type":"insert","data":{"id":2,"name":"B","pay":5.25}}'),
    (8, "row", '{"table":"staff","type":"update","data":{"id":1,"name":null,"pay":12345678.91,"desk":"x"},"old":{"name":"A"}}'),
    (9, "row", '{"table":"payment","type":"insert","data":{"id":7}}'),
    (10, "row", '{"table":"staff","type":"delete","old":{"id":2,"desk":"y"}}'),
    (11, "row", '{"table":"staff","type":"insert","data":{"id":3,"name":"C"}}'),
    (12, "row", '{"table":"staff","type":"delete","data":{"id":3,"name":"C"}}'),
    (13, "rule", rule_event("u", before=TEAM, after=TEAM2)),
    (14, "row", '{"table":"team","type":"insert","data":{"id":11,"name":"Legal","city":"Rome"}}'),
    (15, "row", '{"table":"sector","type":"insert","data":{"id":5,"name":"Air"}}'),
    (16, "rule", rule_event("c", after=SECTOR)),
    (17, "row", '{"table":"sector","type":"insert","data":{"id":6,"name":"Rail"}}'),
    (18, "rule", rule_event("d", before=SECTOR)),
    (19, "row", '{"table":"sector","type":"insert","data":{"id":8,"name":"Sea"}}'),
    (20, "row", '{"table":"staff","type":"insert","data":{"name":"no key"}}'),
    (21, "row", "{bad"),
    (22, "row", b""),
    (23, "row", '{"table":"staff","type":"insert","data":{"id":2,"name":"B2"}}'),
]

GOLDEN_PRELOAD = [tuple(STAFF.values()), tuple(TEAM.values())]

GOLDEN_CELLS = sorted([
    ("dim_staff", "1", "info", "id", "1"),
    ("dim_staff", "1", "info", "name", ""),
    ("dim_staff", "1", "info", "pay", "12345678.91"),
    ("dim_staff", "2", "info", "id", "2"),
    ("dim_staff", "2", "info", "name", "B2"),
    ("dim_staff", "2", "info", "pay", ""),
    ("dim_team", "11", "info", "city", "Rome"),
    ("dim_team", "11", "info", "id", "11"),
    ("dim_team", "11", "info", "name", "Legal"),
])


def golden_log(spark) -> SyncLog:
    rows = [(s, p) for s, f, p in GOLDEN if f == "row"]
    rules = [(s, p) for s, f, p in GOLDEN if f == "rule"]
    return make_log(spark, rows, rules, GOLDEN_PRELOAD)
