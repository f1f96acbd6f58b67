"""Finds passages of benchmark items in training documents, and removes them.

Every run of 13 consecutive words of an item is a window; an item of fewer words is one
window. The hashes of all windows are broadcast, each document's word n-grams are looked
up among them, and every hit is compared word by word before it counts. Words are runs of
ASCII letters and digits and of all characters beyond ASCII; A-Z counts as a-z.

Benchmarks are small, but their size is checked: beyond ``MAX_PART_BYTES`` of text the
items are dealt into parts of at most that size, and the documents pass once for each.

A null or empty text has no words and is never hit. Repeated documents each get their own
result, and repeated items count once each. Without items nothing is hit. The passages of an
item without an id are hit like others, but it is not in the list of items.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .textbytes import ALPHANUMERIC, lists, slices, split_words

WINDOW_WORDS = 13

#: Most benchmark text (bytes) that is broadcast at once.
MAX_PART_BYTES = 32_000_000

OVERLAP = "struct<n_words: bigint, n_hit: bigint, starts: array<bigint>, ends: array<bigint>, items: array<string>>"

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Windows:
    """The windows of some items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.names = [name for name, _ in items]
        found: dict[int, dict[int, dict[bytes, set[int]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for first, data, offsets in slices(pa.array([text for _, text in items], pa.string())):
            words = split_words(data, offsets, ALPHANUMERIC)
            hashes = words.hashes()
            for n in np.unique(np.minimum(words.counts[words.counts > 0], window_words)).tolist():
                at, grams = words.grams(hashes, n)
                if n < window_words:
                    whole = words.counts[words.text_of[at]] == n
                    at, grams = at[whole], grams[whole]
                for i, gram in zip(at.tolist(), grams.tolist(), strict=True):
                    found[n][gram][window_text(words, i, n)].add(first + int(words.text_of[i]))
        self.by_length = {n: {h: {t: tuple(sorted(i)) for t, i in texts.items()} for h, texts in f.items()} for n, f in found.items()}
        self.sorted = {n: np.sort(np.fromiter(f, np.uint64, len(f))) for n, f in found.items()}


def window_text(words, i: int, n: int) -> bytes:
    """The n words from word i on, in lower case, with a space between them."""
    return b" ".join(_WORD.findall(words.data[words.starts[i] : words.ends[i + n - 1]].tobytes().lower()))


def overlaps(texts: pa.Array, earlier: pa.Array | None, windows: Windows) -> pa.Array:
    """For each text its words, the words inside a window, their byte spans, and the items."""
    columns: list[list] = [[], [], [], [], []]
    earlier = earlier.to_pylist() if earlier is not None else None
    for first, data, offsets in slices(texts):
        words = split_words(data, offsets, ALPHANUMERIC)
        hashes = words.hashes()
        change = np.zeros(len(hashes) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        if earlier:
            for i, old in enumerate(earlier[first : first + len(offsets) - 1]):
                items[i].update(old["items"])
                np.add.at(change, np.searchsorted(words.starts, np.array(old["starts"], np.int64) + offsets[i]), 1)
                np.add.at(change, np.searchsorted(words.starts, np.array(old["ends"], np.int64) + offsets[i]), -1)
        for n, known in windows.sorted.items():
            at, grams = words.grams(hashes, n)
            near = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            for k in np.flatnonzero(known[near] == grams).tolist():
                i = int(at[k])
                if who := windows.by_length[n][int(grams[k])].get(window_text(words, i, n)):
                    change[i] += 1
                    change[i + n] -= 1
                    items[int(words.text_of[i])].update(name for x in who if (name := windows.names[x]) is not None)
        hit = np.cumsum(change[:-1]) > 0
        text_of = words.text_of
        joined = np.zeros(len(hit), bool)
        joined[1:] = hit[1:] & hit[:-1] & (text_of[1:] == text_of[:-1])
        opens = np.flatnonzero(hit & ~joined)
        closes = np.flatnonzero(hit & ~np.append(joined[1:], False))
        counts = np.bincount(text_of[opens], minlength=len(offsets) - 1)
        columns[0].append(words.counts)
        columns[1].append(np.bincount(text_of[hit], minlength=len(offsets) - 1))
        columns[2].append(lists(words.starts[opens] - offsets[text_of[opens]], counts))
        columns[3].append(lists(words.ends[closes] - offsets[text_of[closes]], counts))
        columns[4].append(pa.array([sorted(items.get(i, ())) for i in range(len(offsets) - 1)], pa.list_(pa.string())))
    if not columns[0]:
        return pa.array([], pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))
    whole = [pa.concat_arrays([pa.array(x) for x in column]) for column in columns]
    return pa.StructArray.from_arrays(whole, ["n_words", "n_hit", "starts", "ends", "items"])


def find_overlaps(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window_words: int = WINDOW_WORDS, into: str = "overlap",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_hit`` (words inside an
    occurring window), the byte spans ``starts``/``ends`` of the hit passages, and
    ``items``, the ids of the items with occurring windows, sorted as text."""
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 if size <= MAX_PART_BYTES else 2 * size // MAX_PART_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(Windows([(r["name"], r["text"]) for r in rows], window_words))
        if part == 0:
            mark = F.arrow_udf(lambda t, s=shared: overlaps(t, None, s.value), OVERLAP)
            docs = docs.withColumn(into, mark(text))
        else:
            docs.write.parquet(path := run_folder(spark, "overlaps"))
            mark = F.arrow_udf(lambda t, e, s=shared: overlaps(t, e, s.value), OVERLAP)
            docs = spark.read.parquet(path).withColumn(into, mark(text, into))
    return docs


def is_contaminated(overlap: str = "overlap", percent: int = 5):
    """Whether at least ``percent`` of a document's words, and one at least, are hit."""
    return (F.col(f"{overlap}.n_hit") > 0) & (100 * F.col(f"{overlap}.n_hit") >= percent * F.col(f"{overlap}.n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **names: str) -> DataFrame:
    """The documents that are not contaminated, as they were."""
    return find_overlaps(docs, items, into="__overlap", **names).where(~is_contaminated("__overlap")).drop("__overlap")


def cut_passages(docs: DataFrame, items: DataFrame, *, text: str = "text", **names: str) -> DataFrame:
    """All documents, without the passages that are in the benchmark."""
    cut = F.arrow_udf(without_spans, "string")
    found = find_overlaps(docs, items, text=text, into="__overlap", **names)
    return found.withColumn(text, cut(text, "__overlap.starts", "__overlap.ends")).drop("__overlap")


def without_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text without the given byte spans; characters that are cut in part go whole."""
    kept = []
    for text, a, b in zip(texts.cast(pa.large_binary()).to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True):
        if text is not None and a:
            text = b"".join(text[i:j] for i, j in zip([0, *b], [*a, len(text)], strict=True))
        kept.append(text and text.decode("utf-8", "ignore") if text is not None else None)
    return pa.array([x if x != b"" else "" for x in kept], pa.string())


def contamination(spark, folder: str) -> DataFrame:
    """Every document with the benchmark passages it holds."""
    found = find_overlaps(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
