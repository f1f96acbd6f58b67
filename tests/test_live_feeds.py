"""Feeds as they arrive live: offsets that repeat across partitions, old messages delivered
again, and payloads that no sane producer sends. All messages are made up for the tests."""

import json
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimsync import jobs
from dimsync.plans import reports as P
from dimsync.operators.rules import rule_change_log
from dimsync.functions.columns import column_items, safe_table_name
from dimsync.sources.tables import RULE_MESSAGES_SCHEMA

from .scenario import STAFF, TEAM, make_log, rule_event

BATCH = "feed string, seq long, kafka_partition int, msg_key string, value binary, rule_value string, broker_ts timestamp"


def put(table, **data):
    return json.dumps({"table": table, "type": "insert", "data": data})


def test_deep_nesting_and_huge_exponents(spark):
    deep = "[" * 600 + "1" + "]" * 600
    rows = [(1, '{"table":"staff","type":"insert","ts":1e1000000,"data":{"id":%s}}' % deep), (2, '{"table":"staff","ts":-1e-1000000,"data":{"id":{"a":[],"b":{}}}}')]
    began = time.time()
    found = {r.seq: r for r in make_log(spark, rows).decoded.collect()}
    assert time.time() - began < 60
    assert (found[1]["data"]["id"], found[1]["ts"]) == (deep, None)
    assert (found[2]["data"]["id"], found[2]["ts"]) == ('{"a":[],"b":{}}', 0)


def test_rules_with_text_after_them_fail(spark):
    feed = spark.createDataFrame([(1, rule_event("r", after=STAFF) + " {}", None)], RULE_MESSAGES_SCHEMA)
    with pytest.raises(Exception, match="malformed rule message"):
        rule_change_log(feed).collect()


def test_final_line_breaks_count(spark):
    found = spark.createDataFrame([("dim_x\n", "id,\n"), ("dim_x", "id,,")], "name string, list string").select(safe_table_name(F.col("name")), column_items(F.col("list"))).collect()
    assert [tuple(r) for r in found] == [(False, ["id", "\n"]), (True, ["id"])]


def test_every_deleted_rule_is_reported(spark):
    nameless = dict(STAFF, sink_table=None)
    log = make_log(spark, [], [(1, rule_event("r", after=TEAM)), (2, rule_event("d", before=TEAM)), (3, rule_event("d", before=nameless))])
    assert sorted(tuple(r) for r in P.drop_dimension_table(log).select("seq", "existed").collect()) == [(2, True), (3, False)]


def test_payloads_delivered_twice(spark):
    again = put("staff", id=1)
    rows = [(1, again), (1, again), (2, put("team", id=1)), (5, again), (9, again), (7, ""), (8, "")]
    assert [tuple(r) for r in P.duplicate_deliveries(make_log(spark, rows)).collect()] == [(1, 9, 3, "staff")]


def test_late_commits_that_overwrite_newer_ones(spark):
    change = lambda ts, name: json.dumps({"table": "staff", "type": "update", "ts": ts, "data": {"id": 1, "name": name}})
    log = make_log(spark, [(2, change(50, "a")), (3, change(90, "b")), (4, change(60, "c"))], [(1, rule_event("r", after=STAFF))])
    found = P.out_of_order_overwrites(log).select("qualifier", "winning_seq", "winning_ts", "max_earlier_ts").collect()
    assert sorted(map(tuple, found)) == [(q, 4, 60, 90) for q in ("id", "name", "pay")]


def test_history_gives_the_state_at_any_position(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    history = jobs.dimension_history(spark, root).cache()
    low, high = jobs.load(spark, root).change_messages.agg(F.min("seq"), F.max("seq")).first()
    for cut in (low + (high - low) // 3, high):
        held = history.where(f"(valid_from is null or valid_from <= {cut}) and (valid_to is null or valid_to > {cut})").drop("valid_from", "valid_to")
        assert sorted(map(tuple, held.collect())) == sorted(map(tuple, jobs.dimension_state_as_of(spark, root, cut).collect()))


def test_stream_rejects_equal_those_of_the_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = jobs.dimension_sync_rejects_stream(spark, root)
    assert found.columns == ["batch_id", "seq", "reason", "value"]
    assert sorted(map(tuple, found.drop("batch_id").collect())) == sorted(map(tuple, jobs.reject_quarantine(spark, root).collect()))
