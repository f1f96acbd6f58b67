"""Removes passages that an earlier document already has, byte by byte.

A byte goes if it lies in any string of ``LENGTH`` bytes that also starts in a document with
a smaller id. To find these without sorting every suffix of the corpus, texts are parsed by
their content. A rolling hash triggers at the smallest of the ``GRAM``-byte strings within
every ``LENGTH`` bytes, and strings with the same trigger, one after another, make a phrase.
Equal passages have equal triggers wherever they stand, and fall into equal phrases, but for
the phrases at their ends. So a dictionary of all triggers answers for most of a corpus:

* a trigger of one document: nothing in its phrase is repeated elsewhere;
* a trigger whose phrase is the same everywhere: it goes in all documents but the first;
* a trigger with several phrases: their strings are looked up one by one.

Null ids are neither before nor after others: such documents stay whole, and nothing goes on
their account. Rows that repeat an id do not repeat each other. Null and empty texts, and
those shorter than ``LENGTH``, stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import blocks
from .textbytes import byte_hashes, distinct, lists, mix

LENGTH = 50
GRAM = 24

#: Bytes parsed at a time.
_PARSED = 1_000_000

_NOBODY, _SEVERAL = np.int64(2**63 - 1), np.int64(-(2**63))
RESULT = "doc_id long, text_sha256 string, n_bytes long, starts array<long>, ends array<long>, kept binary"


def phrases(block: blocks.Block) -> Iterator[tuple[np.ndarray, ...]]:
    """Of some documents at a time: each phrase's trigger, a hash of its bytes, its document,
    and its first and last string; then a function that hashes the strings from given places."""
    i, n = 0, len(block.doc_ids)
    ids = np.array([_NOBODY if x is None else x for x in block.doc_ids], np.int64)
    while i < n:
        j = max(i + 1, int(np.searchsorted(block.offsets, block.offsets[i] + _PARSED, "right")) - 1)
        base = block.offsets[i]
        offsets = block.offsets[i : j + 1] - base
        hashed = byte_hashes(block.data[base : block.offsets[j]])
        whole = np.diff(offsets) >= LENGTH
        whole &= ids[i:j] != _NOBODY
        counts = np.where(whole, np.diff(offsets) - LENGTH + 1, 0)
        if counts.any():
            lowest = _lowest(hashed(np.arange(offsets[-1] - GRAM + 1), GRAM), LENGTH - GRAM + 1)
            doc = np.repeat(np.arange(j - i), counts)
            at = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[doc]
            trigger = lowest[at]
            new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            # Mixed again, as the smallest hashes would all go to the first shards.
            yield mix(trigger[first]), hashed(at[first], at[last] - at[first] + LENGTH), ids[i:j][doc[first]], at[first] + base, at[last] + base, lambda places, h=hashed, b=base: h(places - b, LENGTH)
        i = j


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _each(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``first`` to ``last``, and which pair each belongs to."""
    sizes = last - first + 1
    of = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


def _reduced(keys: np.ndarray, *columns: tuple[np.ufunc, np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys, and each column reduced to one value for each."""
    if not len(keys):
        return keys, [values for _, values in columns]
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], [reduce.reduceat(values[order], starts) for reduce, values in columns]


def trigger_question(block: blocks.Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each trigger with the first and last document and phrase that have it."""
    found = [(t, p.astype(np.uint32), d) for t, p, d, *_ in phrases(block)]
    trigger, phrase, doc = (np.concatenate([np.zeros(0, k), *c]) for k, c in zip((np.uint64, np.uint32, np.int64), zip(*found, strict=True) if found else ((), (), ()), strict=True))
    keys, (low, high, one, other) = _reduced(trigger, (np.minimum, doc), (np.maximum, doc), (np.minimum, phrase), (np.maximum, phrase))
    return keys, [low, high - low, one, other - one]


def first_document(starts: np.ndarray, low: np.ndarray, more: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(starts, len(low)))
    first, last = np.minimum.reduceat(low, starts), np.maximum.reduceat(low + more, starts)
    same = np.minimum.reduceat(one, starts) == np.maximum.reduceat(one + other, starts)
    return np.repeat(np.where(first == last, _NOBODY, np.where(same, first, _SEVERAL)), sizes)


def unsure_strings(parts: list[tuple], triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the document of each string in phrases that must be looked up one by one."""
    known = distinct(np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)]))
    keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for trigger, _, doc, first, last, hashed in parts:
        unsure = triggers[np.searchsorted(known, trigger)] == _SEVERAL
        places, of = _each(first[unsure], last[unsure])
        keys.append(hashed(places))
        docs.append(doc[unsure][of])
    return np.concatenate(keys), np.concatenate(docs)


def string_question(block: blocks.Block, triggers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each string of the phrases that must be looked up, with the first document that has it."""
    keys, docs = unsure_strings(list(phrases(block)), triggers)
    return _reduced(keys, (np.minimum, docs))


def lowest_document(starts: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.append(starts, len(doc))))


def repeats(block: blocks.Block, triggers: np.ndarray, strings: np.ndarray) -> pa.RecordBatch:
    """The documents without what earlier ones have."""
    parts = list(phrases(block))
    known = distinct(np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)]))
    known_strings = distinct(unsure_strings(parts, triggers)[0])
    change = np.zeros(len(block.data) + 1, np.int32)
    for trigger, _, doc, first, last, hashed in parts:
        answer = triggers[np.searchsorted(known, trigger)]
        whole = (answer != _SEVERAL) & (answer < doc)
        places, of = _each(first[answer == _SEVERAL], last[answer == _SEVERAL])
        places = places[strings[np.searchsorted(known_strings, hashed(places))] < doc[answer == _SEVERAL][of]]
        np.add.at(change, np.concatenate([first[whole], places]), 1)
        np.add.at(change, np.concatenate([last[whole], places]) + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    before, after = np.zeros_like(gone), np.zeros_like(gone)
    before[1:], after[:-1] = gone[:-1], gone[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(gone))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
    doc = np.searchsorted(block.offsets, starts, "right") - 1
    n = len(block.doc_ids)
    counts = np.bincount(doc, minlength=n)
    texts = [(block.data[a:b], ~gone[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
    columns = [
        pa.array(block.doc_ids, pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t, _ in texts], pa.string()), pa.array(np.diff(block.offsets)),
        lists(starts - block.offsets[doc], counts), lists(ends - block.offsets[doc], counts), pa.array([t[k].tobytes() for t, k in texts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in RESULT.split(", ")])


def find_repeats(docs: DataFrame) -> DataFrame:
    """For each document the byte spans that earlier ones have, and the bytes that are kept."""
    packed, shards = blocks.pack(docs)
    first, _ = blocks.ask(packed, shards, "triggers", trigger_question, first_document, [])
    answers = [("triggers", np.int64)]
    second, _ = blocks.ask(first, shards, "strings", string_question, lowest_document, answers)
    return blocks.conclude(second, repeats, RESULT, [*answers, ("strings", np.int64)])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """All documents, their texts without repeated passages; characters cut in part go whole."""
    decode = F.arrow_udf(lambda texts: pa.array([x and x.decode("utf-8", "ignore") for x in texts.cast(pa.large_binary()).to_pylist()], pa.string()), "string")
    changed = find_repeats(docs).where(F.size("starts") > 0).dropDuplicates(["doc_id", "text_sha256"])
    changed = changed.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"), F.coalesce(decode("kept"), F.lit("")).alias("__kept"))
    joined = docs.join(changed, (F.col("doc_id") == F.col("__id")) & (F.sha2(F.col("text").cast("binary"), 256) == F.col("__sha")), "left")
    return joined.withColumn("text", F.when(F.col("__id").isNotNull(), F.col("__kept")).otherwise(F.col("text"))).select(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it."""
    found = find_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
