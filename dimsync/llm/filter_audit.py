"""What each of five document filters removes, in every order in which they could run.

Every document gets a mask of the filters that it fails. Documents are counted by mask, so what
is left for the orders is a table of at most 32 masks for each part (language). From it a
decision diagram is built for each part: one level for each filter, with the number of documents
below every node. Two neighbouring filters are exchanged by swapping two levels, and along the
path on which all filters are passed lie the steps of an order.

Filters, with the condition that fails a document:

* ``A``: fewer than 200 words;
* ``B``: fewer than half of its words are distinct;
* ``C``: more than 3 % of its characters are in A-Z;
* ``D``: it has one of the characters ``#$%&*|``;
* ``E``: a document with a smaller id has the same text.

A null text counts as an empty one, a null language as the empty string. Of rows that share both
text and id one passes ``E``; rows without an id come last. Labels may repeat an id: one that
says 1 is enough. Without documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import written_once
from .textbytes import SPACED, mix, slices, split_words

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3

_REPEATED = 1 << FILTERS.index("E")
_MARKS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")

#: Documents, good ones and toxic ones.
Counts = tuple[int, int, int]


def text_failures(texts: pa.Array) -> pa.Array:
    """The mask of the filters that each text fails by itself, ``E`` excepted."""
    out = [np.zeros(0, np.int32)]
    for _, data, offsets in slices(texts):
        words = split_words(data, offsets, SPACED)
        n, of = words.counts, words.text_of
        keys = mix(words.hashes(fold=False) + of.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        order = np.argsort(keys)
        new = np.ones(len(order), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        different = np.bincount(of[order][new], minlength=len(n))
        characters, capitals, marks = (_sums(x, offsets) for x in (data & 0xC0 != 0x80, _CAPITALS[data], _MARKS[data]))
        failed = (n < MIN_WORDS, 100 * different < MIN_DISTINCT_PERCENT * n, 100 * capitals > MAX_CAPITALS_PERCENT * characters, marks > 0)
        out.append(sum(f.astype(np.int32) << k for k, f in enumerate(failed)))
    return pa.array(np.concatenate(out), pa.int32())


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, and how many ``docs``, ``good`` and ``toxic`` ones have that mask."""
    text = F.coalesce("text", F.lit(""))
    masks = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("sha"),
        F.arrow_udf(text_failures, "int")("text").alias("mask"),
    )
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(f) for c, f in (("quality", "good"), ("toxic", "toxic"))))
    flags = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    rows = written_once(masks.join(known, "doc_id", "left").select("doc_id", "part", "sha", "mask", *flags), "failure-masks")

    # All rows are counted as repeated texts; then the first of each text is moved to where it belongs.
    # Both counts combine before their shuffle, however often one text occurs.
    kind = ["part", "mask", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("first")
    firsts = rows.groupBy("sha").agg(first).groupBy(*(F.col(f"first.{c}").alias(c) for c in kind)).agg(F.count("*").alias("n"))
    repeated = F.col("mask").bitwiseOR(F.lit(_REPEATED)).alias("mask")
    moved = [c if c != "mask" else repeated for c in kind]
    counted = (
        rows.groupBy(*kind).agg(F.count("*").alias("n")).select(*moved, "n")
        .union(firsts.select(*moved, -F.col("n"))).union(firsts)
    )
    of = lambda flag: F.sum(F.col("n") * F.col(flag)).alias(flag)
    return counted.groupBy("part", "mask").agg(F.sum("n").alias("docs"), of("good"), of("toxic"))


# A diagram is a pair of its counts and, but for the last level, its two branches: the diagrams
# of the documents that pass its first filter and of those that fail it.

def _joined(passed: tuple, failed: tuple) -> tuple:
    return tuple(map(sum, zip(passed[0], failed[0], strict=True))), (passed, failed)


def diagram(counts: dict[int, Counts], level: int = 0, mask: int = 0) -> tuple:
    """The diagram of documents counted by mask, its levels in the order of ``FILTERS``."""
    if level == len(FILTERS):
        return counts.get(mask, (0, 0, 0)), None
    return _joined(diagram(counts, level + 1, mask), diagram(counts, level + 1, mask | 1 << level))


def swapped(node: tuple, level: int) -> tuple:
    """The diagram with a level and the one below it exchanged."""
    passed, failed = node[1]
    if level:
        return _joined(swapped(passed, level - 1), swapped(failed, level - 1))
    (both, second), (first, neither) = passed[1], failed[1]
    return _joined(_joined(both, first), _joined(second, neither))


def plain_changes(n: int) -> Iterator[int]:
    """Places whose swaps with the next one lead through all orders of ``n`` things."""
    inner = plain_changes(n - 1) if n > 1 else iter(())
    down = True
    while n > 1:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        place = next(inner, None)
        if place is None:
            return
        yield place + down
        down = not down


def order_steps(counts: dict[int, Counts]) -> Iterator[tuple[str, list[tuple[Counts, Counts]]]]:
    """Every order of the filters with what each of its steps keeps and removes."""
    order, node = list(FILTERS), diagram(counts)
    changes = plain_changes(len(order))
    while True:
        steps, at = [], node
        while at[1]:
            at, removed = at[1]
            steps.append((at[0], removed[0]))
        yield "".join(order), steps
        place = next(changes, None)
        if place is None:
            return
        order[place : place + 2] = reversed(order[place : place + 2])
        node = swapped(node, place)


def audit_part(table: pa.Table) -> pa.Table:
    """The steps of all orders for one part's masks."""
    found = table.to_pydict()
    counts = dict(zip(found["mask"], zip(found["docs"], found["good"], found["toxic"], strict=True), strict=True))
    orders = list(order_steps(counts))
    failing, alone, over_all = (dict.fromkeys(FILTERS, 0) for _ in range(3))
    for order, steps in orders:
        # First, a filter removes all that fail it; last, those that fail no other.
        failing[order[0]], alone[order[-1]] = steps[0][1][0], steps[-1][1][0]
        for name, (_, removed) in zip(order, steps, strict=True):
            over_all[name] += removed[0]
    rows = [
        (found["part"][0], order, k, kept[0], lost[0], failing[name] - lost[0], alone[name], lost[1], lost[2], over_all[name])
        for order, steps in orders
        for k, (name, (kept, lost)) in enumerate(zip(order, steps, strict=True), 1)
    ]
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [f.split() for f in STEPS.split(", ")]
    return pa.table({f: pa.array(c, kinds[t]) for (f, t), c in zip(fields, zip(*rows, strict=True), strict=True)})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step; see ``STEPS``. ``redundant`` are
    documents that an earlier filter removed, ``unique_fails`` those that fail no other filter,
    ``shapley`` what the filter removes in all orders together."""
    return count_masks(docs, labels).groupBy("part").applyInArrow(audit_part, STEPS)


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
