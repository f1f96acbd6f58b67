"""dimsync: keep keyed dimension tables in sync with a database change log, on Spark.

Row changes of many source tables arrive on one topic; a rule table, itself followed
by a change feed, says which tables are dimensions, where each goes, which columns are
kept and which column is the key. The jobs route each change by the rule in force at
its position, apply upserts and row deletes, and create, drop and rebuild tables as
the rules change. The same DataFrame functions serve batch replay and checkpointed
Structured Streaming.
"""
