"""Near duplicates by a grouped prefix join on word shingles.

Two documents are linked if their sets of five-word shingles have a Jaccard similarity of 0.8
or more. With all shingles in one order, rare ones first, linked documents have a common
shingle near the start of both lists (the prefix), and what follows it is long enough.

* Documents with equal sets are one class; classes with equal prefixes and size are one group.
* Groups are matched by the shingles of their prefixes, then expanded, and their classes'
  texts compared in full.
* First each group meets only one other for its shingles, which joins most copies of a text.
  Then, for each shingle, what is still apart from its largest component meets all others. So
  a thousand copies of a text cost about a thousand comparisons, and no link is missed.

The order is by how often shingles occur, counted in ``FREQUENCY_CELLS`` cells by their hash;
any order gives the same result. Words lie between ASCII white space, with A-Z as a-z. A text
of fewer than five words has one shingle, all of it; one without words, or null, has none and
is linked with nothing. Rows that repeat an id are documents of their own; null ids never
name a component, unless all of its ids are null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import blocks
from .components import components
from .textbytes import SPACED, distinct, mix, slices, split_words

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENCY_CELLS = 1 << 17

_CELL_SHIFT = np.uint64(47)
DOCS = "doc_id long, n_shingles long, class long, text_sha256 string"
CLASSES = "class long, group long, size long, keys array<struct<key: bigint, place: bigint>>, outline binary, block long, doc long"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, levels: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order; with ``levels``, rare ones first."""
    words = split_words(data, offsets, SPACED)
    hashes = words.hashes()
    at, grams = words.grams(hashes, SHINGLE_WORDS)
    first = np.searchsorted(at, words.first)
    if levels is not None:
        grams = _ordered(grams, levels)
    short = {}
    for n in range(1, SHINGLE_WORDS):
        if (words.counts == n).any():
            begin, whole = words.grams(hashes, n)
            short[n] = dict(zip(begin.tolist(), whole, strict=True))
    for i, n in enumerate(words.counts.tolist()):
        if 0 < n < SHINGLE_WORDS:
            one = np.array([short[n][int(words.first[i])]], np.uint64)
            yield one if levels is None else _ordered(one, levels)
        else:
            yield distinct(grams[first[i] : first[i + 1]])


def _ordered(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels[grams >> _CELL_SHIFT] | grams >> np.uint64(8)


def block_sets(block: blocks.Block, levels: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sets of a block's documents, a few MB of text at a time."""
    i, n = 0, len(block.doc_ids)
    while i < n:
        j = max(i + 1, int(np.searchsorted(block.offsets, block.offsets[i] + 2_000_000, "right")) - 1)
        yield from shingle_sets(block.data[block.offsets[i] : block.offsets[j]], block.offsets[i : j + 1] - block.offsets[i], levels)
        i = j


def frequency_levels(packed: DataFrame) -> np.ndarray:
    """The highest byte of each cell's shingles in the common order: 0 for all but those that
    occur much more often than most."""

    def count(block: blocks.Block) -> pa.RecordBatch:
        cells = np.concatenate([np.zeros(0, np.int64), *((s >> _CELL_SHIFT).astype(np.int64) for s in block_sets(block))])
        n = np.bincount(cells, minlength=FREQUENCY_CELLS)
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["cell", "n"])

    found = blocks.conclude(packed, count, "cell long, n long", []).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(FREQUENCY_CELLS)
    n[found["cell"].to_numpy()] = found["n"].to_numpy()
    return levels_of(n)


def levels_of(n: np.ndarray) -> np.ndarray:
    """The highest byte for cells with these counts. A cell counts many rare shingles together, more
    of them the larger the corpus; a frequent one shows by what its cell has beyond that and its
    usual spread."""
    usual = np.median(n)
    excess = (n - usual) / (6 * np.sqrt(usual) + 10)
    return np.where(excess > 1, np.clip(1 + 8 * np.log2(np.maximum(excess, 1)), 0, 255), 0).astype(np.uint64) << np.uint64(56)


def describe(found: np.ndarray) -> tuple[np.uint64, np.uint64, np.ndarray]:
    """The class and group of a set, and its prefix."""
    size = len(found)
    prefix = found[: size + (-PERCENT * size) // 100 + 1]
    name = lambda values, seed: mix(mix(values).sum(keepdims=True) * np.uint64(2 * seed + 1) + np.uint64(size * 64 + seed))[0] >> np.uint64(1)
    return name(found, 1), name(prefix, 2), prefix


def links_of(packed: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``n_shingles`` and ``class`` of every document, and the links of classes."""
    spark = packed.sparkSession
    levels = spark.sparkContext.broadcast(frequency_levels(packed))

    def classes(block: blocks.Block, owned: np.ndarray | None = None) -> dict[int, tuple[int, np.ndarray, np.ndarray, int]]:
        """Group, set, prefix and first document of each class, with ``owned`` only of those this
        block answers for."""
        found = {}
        for i, s in enumerate(block_sets(block, levels.value)):
            if len(s):
                name, group, prefix = describe(s)
                found.setdefault(int(name), (int(group), s, prefix, i))
        if owned is not None:
            found = {name: found[name] for name, own in zip(sorted(found), owned, strict=True) if own}
        return found

    def owner_question(block: blocks.Block) -> tuple[np.ndarray, list[np.ndarray]]:
        names = np.array(sorted(classes(block)), np.uint64)
        return names, [np.zeros(len(names), np.uint8)]

    def first_asker(starts: np.ndarray, nothing: np.ndarray) -> np.ndarray:
        out = np.zeros(len(nothing), np.uint8)
        out[starts] = 1
        return out

    def prefix_question(block: blocks.Block, owned: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[2] for x in classes(block, owned).values())]), return_counts=True)
        return keys, [n.astype(np.uint32)]

    def is_shared(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(n, starts) > 1, np.diff(np.append(starts, len(n)))).astype(np.uint8)

    def documents(block: blocks.Block) -> pa.RecordBatch:
        rows = [(len(s), int(describe(s)[0]) if len(s) else None) for s in block_sets(block, levels.value)]
        texts = [hashlib.sha256(block.data[a:b]).hexdigest() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        columns = [block.doc_ids, *([r[k] for r in rows] for k in (0, 1)), texts]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),), strict=True)], [x.split()[0] for x in DOCS.split(", ")])

    def candidates(block: blocks.Block, owned: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        found = classes(block, owned)
        keys = distinct(np.concatenate([np.zeros(0, np.uint64), *(x[2] for x in found.values())]))
        rows = []
        for name, (group, whole, prefix, i) in found.items():
            places = np.flatnonzero(shared[np.searchsorted(keys, prefix)])
            if len(places):
                pairs = [{"key": k, "place": p} for k, p in zip(prefix[places].view(np.int64).tolist(), places.tolist(), strict=True)]
                rows.append((name, group, len(whole), pairs, outline(whole), block.name, i))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int64())])), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [()] * 7, kinds, strict=True)], ["class", "group", "size", "keys", "outline", "block", "doc"])

    out = run_folder(spark, "near-duplicates")
    blocks.conclude(packed, documents, DOCS, []).write.parquet(f"{out}/documents")
    owned, _ = blocks.ask(packed, shards, "owned", owner_question, first_asker, [])
    shared, _ = blocks.ask(owned, shards, "shared", prefix_question, is_shared, [("owned", np.uint8)])
    blocks.conclude(shared, candidates, CLASSES, [("owned", np.uint8), ("shared", np.uint8)]).write.option("compression", "zstd").parquet(f"{out}/classes")
    found = spark.read.parquet(f"{out}/classes")
    places = found.select("group", "size", F.explode("keys").alias("k")).select("group", "size", "k.*").distinct()

    # Each group meets the smallest group with one of its shingles, and its classes their first.
    leads = places.groupBy("key").agg(F.min(F.struct("group", "size", "place")).alias("lead"))
    near = places.join(leads, "key").where(_may_link("size", "place", "lead.size", "lead.place")).groupBy("group").agg(F.min("lead.group").alias("lead"))
    first = found.groupBy("group").agg(F.min("class").alias("b"))
    members = found.select(F.col("class").alias("a"), "group")
    pairs = members.join(first, "group").select("a", "b").union(members.join(near, "group").join(first.withColumnRenamed("group", "lead"), "lead").select("a", "b"))
    linked = verified(pairs, found, packed, shards, f"{out}/first")

    # What is still apart from a shingle's largest component meets all others that have it.
    part = found.select("class", "group", "size", "keys").join(components(linked).withColumnRenamed("node", "class"), "class", "left")
    part = part.withColumn("component", F.coalesce("component", "class"))
    part.write.parquet(f"{out}/parts")
    part = spark.read.parquet(f"{out}/parts")
    sides = part.select("group", "size", "component", F.explode("keys").alias("k")).select("group", "size", "component", "k.*").distinct()
    largest = sides.groupBy("key", "component").count().groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("n"))
    sides = sides.join(largest.where("n > 1").select("key", F.col("most.component").alias("most")), "key")
    one, other = (sides.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("group", "size", "component", "place", "most"))) for s in "ab")
    met = one.where("component_a <> most_a").join(other, "key").where("component_a <> component_b").where(_may_link("size_a", "place_a", "size_b", "place_b"))
    met = met.select("group_a", "component_a", "group_b", "component_b").distinct()
    for side in "ab":
        met = met.join(part.select(F.col("group").alias(f"group_{side}"), F.col("component").alias(f"component_{side}"), F.col("class").alias(side)), [f"group_{side}", f"component_{side}"])
    return spark.read.parquet(f"{out}/documents"), linked.union(verified(met.select("a", "b"), found, packed, shards, f"{out}/second"))


def _may_link(size_a: str, place_a: str, size_b: str, place_b: str):
    """Whether two sets can be similar enough if this is the first shingle they share."""
    a, b = F.col(size_a), F.col(size_b)
    most = F.least(a - F.col(place_a), b - F.col(place_b))
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b)) & ((100 + PERCENT) * most >= PERCENT * (a + b))


def verified(pairs: DataFrame, classes: DataFrame, packed: DataFrame, shards: int, path: str) -> DataFrame:
    """The pairs of classes ``a``, ``b`` whose texts are similar enough. Only for pairs that their
    outlines don't tell apart is a text sent, and once to each block that compares it: that of
    the class with more pairs goes to the other's."""
    spark = classes.sparkSession
    pairs = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.struct("size", "outline", "block", "doc").alias(f"of_{side}")), side)
    alike = F.arrow_udf(may_be_similar, "boolean")("of_a.size", "of_a.outline", "of_b.size", "of_b.outline")
    pairs.where(alike).select("a", "b", *(F.col(f"of_{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("block", "doc"))).write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")
    busy = pairs.select(F.explode(F.array("a", "b")).alias("class")).groupBy("class").count()
    for side in "ab":
        pairs = pairs.join(busy.select(F.col("class").alias(side), F.col("count").alias(f"n_{side}")), side)
    sent = lambda c, own, other: F.when(F.col("n_a") >= F.col("n_b"), F.col(f"{c}_{own}")).otherwise(F.col(f"{c}_{other}"))
    asked = pairs.select(sent("block", "a", "b").alias("block"), sent("doc", "a", "b").alias("doc"), sent("block", "b", "a").alias("to"), F.struct("a", "b", sent("doc", "b", "a").alias("doc")).alias("pair"))
    asked = asked.groupBy("block", "doc", "to").agg(F.collect_list("pair").alias("pairs"))
    texts = blocks.visit(packed, shards, asked, send_texts, "block long, pairs array<struct<a: bigint, b: bigint, doc: bigint>>, text binary")
    blocks.visit(packed, shards, texts, similar_pairs, "a long, b long").write.parquet(path)
    return spark.read.parquet(path)


def send_texts(block: blocks.Block, asked: pa.RecordBatch) -> pa.RecordBatch:
    """The texts that other blocks ask for, with the pairs they are asked for."""
    texts = [zstandard.compress(block.data[block.offsets[i] : block.offsets[i + 1]].tobytes(), 1) for i in asked.column("doc").to_pylist()]
    return pa.RecordBatch.from_arrays([asked.column("to"), asked.column("pairs"), pa.array(texts, pa.binary())], ["block", "pairs", "text"])


def similar_pairs(block: blocks.Block, sent: pa.RecordBatch) -> pa.RecordBatch:
    """Of pairs of a text sent and one of the block, those with the asked similarity."""

    def sets(texts: list[bytes]) -> list[np.ndarray]:
        return [s for _, data, offsets in slices(pa.array(texts, pa.large_binary())) for s in shingle_sets(data, offsets)]

    out = []
    for i in range(0, sent.num_rows, 200):
        some = sent.slice(i, 200)
        pairs = some.column("pairs").to_pylist()
        own = sorted({pair["doc"] for row in pairs for pair in row})
        of = dict(zip(own, sets([block.data[block.offsets[k] : block.offsets[k + 1]].tobytes() for k in own]), strict=True))
        for one, row in zip(sets([zstandard.decompress(x) for x in some.column("text").to_pylist()]), pairs, strict=True):
            out += [(pair["a"], pair["b"]) for pair in row if similar(one, of[pair["doc"]])]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ((), ()))], ["a", "b"])


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sets have the asked similarity."""
    both = len(one) + len(other) - len(distinct(np.concatenate([one, other])))
    return 100 * both >= PERCENT * (len(one) + len(other) - both)


def outline(found: np.ndarray) -> bytes:
    """A set as bits: each shingle sets the one that its lowest bits name. There are two to four
    bits for a shingle."""
    bits = np.zeros(max(64, 2 ** (2 * len(found) - 1).bit_length()), bool)
    bits[(found & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_be_similar(size_a: pa.Array, outline_a: pa.Array, size_b: pa.Array, outline_b: pa.Array) -> pa.Array:
    """Whether sets of these sizes and outlines can have the asked similarity: each bit that only
    one of them has stands for at least one shingle that the other lacks."""
    out = []
    for n, one, m, other in zip(*(x.to_pylist() for x in (size_a, outline_a, size_b, outline_b)), strict=True):
        width = min(len(one), len(other))
        x, y = (np.bitwise_or.reduce(np.frombuffer(bits, np.uint8).reshape(-1, width)) for bits in (one, other))
        both = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
        out.append(100 * both >= PERCENT * (n + m - both))
    return pa.array(out, pa.bool_())


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked with it, of every
    document; also ``component`` (null without words) and ``text_sha256``."""
    rows, links = links_of(*blocks.pack(docs))
    rows = rows.join(components(links).withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Of each component the document with the smallest id, and all documents without words, as
    they were."""
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256")
    kept = find_near_duplicates(docs).where("component is not null").groupBy("component").agg(F.min(rank).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("__id"), F.col("first.text_sha256").alias("__sha"))
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    keyed = docs.where(has_words).withColumn("__own", F.sha2(F.col("text").cast("binary"), 256))
    one = keyed.join(kept, (F.col("__own") == F.col("__sha")) & F.col("doc_id").eqNullSafe(F.col("__id"))).dropDuplicates(["doc_id", "__own"])
    return one.select(*docs.columns).union(docs.where(~has_words))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near duplicates that it is in."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
