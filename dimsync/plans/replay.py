"""Batch replay of the change log under changing rules.

``SyncLog`` holds the four inputs of the sync (row-change topic, rule table read at
start, rule feed, stored cells) and derives every intermediate DataFrame lazily. The
same derivations serve the batch job, the state at a position, and each micro-batch
of the stream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import cells as C
from ..operators import changelog as L
from ..operators import lifecycle as T
from ..operators import routing as R
from ..operators import rules as Q
from ..operators.sizing import bounded, broadcast_if_small, materialize_small, written_once
from ..sources.rules import rule_preload, rule_rows


class SyncLog:
    """The sync's inputs and everything derived from them.

    ``change_messages``: seq, kafka_partition, msg_key, value (bytes), broker_ts.
    ``rule_table``: the rule table as read at start (rule in its first five columns).
    ``rule_messages``: seq, value (change-event JSON), broker_ts.
    ``dim_cells``: stored cells before the log (sink_table, row_key, family, qualifier, value).
    ``preload``: the rules loaded at start, when they were saved by an earlier run.
    """

    def __init__(self, change_messages: DataFrame, rule_table: DataFrame | None,
                 rule_messages: DataFrame, dim_cells: DataFrame | None,
                 preload: DataFrame | None = None):
        self.change_messages = change_messages
        self.rule_table = rule_table
        self.rule_messages = rule_messages
        self.dim_cells = dim_cells
        self._preload = preload

    def until(self, cut: int) -> "SyncLog":
        """The log with only messages at or before ``cut`` (rules and rows)."""
        return SyncLog(
            self.change_messages.where(F.col("seq") <= F.lit(cut)),
            self.rule_table,
            self.rule_messages.where(F.col("seq") <= F.lit(cut)),
            self.dim_cells,
            self._preload,
        )

    # ---- rules -------------------------------------------------------------
    @cached_property
    def rule_rows_all(self) -> DataFrame:
        return rule_rows(self.rule_table)

    @cached_property
    def preload(self) -> DataFrame:
        if self._preload is not None:
            return materialize_small(self._preload)
        return materialize_small(rule_preload(self.rule_table))

    @cached_property
    def rule_log(self) -> DataFrame:
        return materialize_small(Q.rule_change_log(self.rule_messages))

    @cached_property
    def touches(self) -> DataFrame:
        return Q.rule_touches(self.rule_log, self.preload)

    @cached_property
    def versions(self) -> DataFrame:
        return materialize_small(Q.rule_versions(self.touches))

    @cached_property
    def checked_versions(self) -> DataFrame:
        return Q.checked_versions(self.versions)

    @cached_property
    def rules_at_end(self) -> DataFrame:
        return Q.rule_state(self.touches)

    @cached_property
    def base_tables(self) -> DataFrame:
        """Tables holding stored cells (one row per table, so rule-sized)."""
        if self.dim_cells is None:
            return self.rule_log.sparkSession.createDataFrame([], "sink_table string")
        return materialize_small(self.dim_cells.select("sink_table").distinct())

    @cached_property
    def table_events(self) -> DataFrame:
        return materialize_small(T.table_events(self.rule_log, self.preload, self.base_tables, self.versions))

    @cached_property
    def last_drops(self) -> DataFrame:
        return bounded(T.last_drops(self.table_events), self.table_events)

    @cached_property
    def drop_lists(self) -> DataFrame:
        return bounded(T.drop_lists(self.table_events), self.table_events)

    @cached_property
    def live_tables(self) -> DataFrame:
        return bounded(T.live_tables(self.table_events, self.base_tables), self.table_events, self.base_tables)

    # ---- row path ----------------------------------------------------------
    # Rows repeated under one seq are copies. They are removed after decoding, so that only the
    # columns a result needs are shuffled and never the payloads.
    @cached_property
    def texts(self) -> DataFrame:
        return L.drop_empty_messages(self.change_messages.dropDuplicates(["seq"]))

    @cached_property
    def decoded_copies(self) -> DataFrame:
        """Every non-empty message as delivered, decoded; copies stay."""
        return L.decode_texts(L.drop_empty_messages(self.change_messages)).drop("text")

    def decode_once(self, *more_tables: str) -> "SyncLog":
        """Decode the log now and keep the changes of all tables that any rule names, and of
        ``more_tables``, in the shared folder. For results that go over the changes repeatedly."""
        ruled = bounded(self.versions.select(F.col("source_table").alias("_st")).distinct(), self.versions)
        wanted = self.decoded_copies.join(broadcast_if_small(ruled), F.col("table") == F.col("_st"), "left")
        wanted = wanted.where(F.col("_st").isNotNull() | F.col("table").isin(*more_tables)).drop("_st")
        log = SyncLog(self.change_messages, self.rule_table, self.rule_messages, self.dim_cells, self._preload)
        log.__dict__.update({k: v for k, v in self.__dict__.items() if k in ("preload", "rule_log", "touches", "versions")})
        log.__dict__["decoded_copies"] = written_once(wanted, "decoded")
        return log

    @cached_property
    def decoded(self) -> DataFrame:
        return self.decoded_copies.dropDuplicates(["seq"])

    @cached_property
    def row_changes(self) -> DataFrame:
        return L.row_change_log(self.decoded)

    @cached_property
    def image_copies(self) -> DataFrame:
        well_formed = self.decoded_copies.where(F.col("is_object"))
        return L.select_row_image(well_formed, keep=("ts", "old"))

    @cached_property
    def images(self) -> DataFrame:
        """Non-marker changes with their row image, commit ts and old values."""
        return self.image_copies.dropDuplicates(["seq"])

    @cached_property
    def routed_copies(self) -> DataFrame:
        return R.annotate_routed(R.route_as_of(self.image_copies, self.versions))

    @cached_property
    def routed(self) -> DataFrame:
        """Routed changes, rejects included: seq, database, table, type, image, the
        rule in force (with valid_from), row_key, family, items, reason. A rule without
        a key routes its rows, which are then rejected for their missing row key."""
        return self.routed_copies.dropDuplicates(["seq"])

    def require_valid_rules(self) -> None:
        """Fail when a rule in force has no family or column list: applying it
        would write cells nobody can address."""
        # Aggregate the checked column itself, so that it cannot be pruned away.
        self.checked_versions.agg(F.count("source_table")).collect()

    @cached_property
    def applicable(self) -> DataFrame:
        """Routed changes that the sync applies (puts and deletes, rejects excluded)."""
        return self.routed_copies.where(F.col("reason").isNull()).dropDuplicates(["seq"])

    @cached_property
    def outcome_copies(self) -> DataFrame:
        decoded = R.decode_all(self.change_messages, keep=("kafka_partition",))
        return R.classify_messages(decoded, self.versions)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every distinct message with its outcome (see ``classify_messages``)."""
        return self.outcome_copies.dropDuplicates(["seq"])

    @cached_property
    def rejects(self) -> DataFrame:
        rejected = self.outcome_copies.where(F.col("outcome") == "rejected")
        return rejected.select("seq", "reason", F.col("text").alias("value")).dropDuplicates(["seq"])

    # ---- cells -------------------------------------------------------------
    def change_records(self, source: DataFrame | None = None) -> DataFrame:
        return C.change_records(self.applicable if source is None else source)

    @cached_property
    def final_cells_ranked(self) -> DataFrame:
        """Cells at the end with the seq of the winning put (``BASE_SEQ`` for stored cells)."""
        self.require_valid_rules()
        return C.apply_changes(self.dim_cells, self.all_records, self.last_drops)

    @cached_property
    def all_records(self) -> DataFrame:
        """The records of every message as delivered. Copies share a seq and every reduction
        of cells gives the same with them, so the payloads need no shuffle to remove them."""
        return C.change_records(self.routed_copies.where(F.col("reason").isNull()))

    @cached_property
    def final_cells(self) -> DataFrame:
        return self.final_cells_ranked.select(*C.CELL_KEY, "value")
