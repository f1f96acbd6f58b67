"""Questions about values that many documents share, asked and answered in bulk.

Counting every n-gram or phrase of a corpus as a row of its own costs far more than its
text. Here documents are packed into blocks. A block asks about each distinct 64-bit key in
it once, with what it knows itself; the keys are dealt by their value to shards, each of
which combines what all blocks sent and answers in the order of the question. Keys are
hashes, so shards are even, and a key that is in every document is asked once per block.

The texts of the blocks are written once, as files in the shared folder. Spark moves only
where they are, and the task that holds a block's answers opens its texts. Answers lie in a
table bucketed by block, so later questions use them where they are. Tasks can be run again.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import storage
from .textbytes import text_bytes

#: Text (bytes) of a block; a longer document is a block of its own.
BLOCK_BYTES = 5_000_000

#: Text (bytes) for which there is one shard.
SHARD_BYTES = 16_000_000

#: Keys of a shard that are sorted and combined at a time.
ANSWERED_KEYS = 500_000

#: Blocks of a task, on average.
TASK_BLOCKS = 2

#: Most buckets of a table, as Spark allows by default.
MAX_BUCKETS = 100_000

PLACE = "block long, path string, begin long, size long"


@cache
def _zstd() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """One of each for all calls, as making them takes longer than compressing a short array."""
    return zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, all second bytes, and so on."""
    return _zstd()[0].compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(_zstd()[1].decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def give_back() -> None:
    """Returns freed memory to the system. Left alone, a worker keeps the most that it ever used."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only GNU's C library needs it
        trim(0)


@dataclass
class Block:
    """Some documents: their block's name, their ids (masked where null), flags (or what else was
    given with them), bytes, and where each begins."""

    name: int
    doc_ids: list[int | None]
    flags: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def pack(docs: DataFrame, flag: Column | None = None) -> tuple[DataFrame, int]:
    """Where the blocks of ``doc_id`` and ``text`` are, and how many shards suit them."""
    spark = docs.sparkSession
    folder = run_folder(spark, "blocks")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        path = f"{folder}/texts/{uuid.uuid4().hex}"
        places = []

        def put() -> None:
            begin = file.tell()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
            table = pa.Table.from_batches(held).combine_chunks()
            with pa.ipc.new_stream(file, table.schema, options=options) as out:
                out.write_table(table)
            places.append((uuid.uuid4().int >> 65, path, begin, file.tell() - begin))

        with storage.create(path) as file:
            for batch in batches:
                ends = text_bytes(batch.column("text"))[1][1:]
                begin = 0
                while begin < batch.num_rows:
                    before = ends[begin - 1] if begin else 0
                    end = min(batch.num_rows, int(np.searchsorted(ends, before + BLOCK_BYTES - size)) + 1)
                    held.append(batch.slice(begin, end - begin))
                    size += int(ends[end - 1] - before)
                    begin = end
                    if size >= BLOCK_BYTES:
                        put()
                        held, size = [], 0
            if held:
                put()
        if places:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places, strict=True)], ["block", "path", "begin", "size"])

    source = docs.select("doc_id", "text", (F.lit(False) if flag is None else flag).alias("flag"))
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    source.mapInArrow(write, PLACE).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places").repartition(_tasks(spark, shards), "block"), shards


def _tasks(spark: SparkSession, shards: int) -> int:
    """Over how many tasks the blocks are dealt."""
    return min(MAX_BUCKETS, max(spark.sparkContext.defaultParallelism, shards * SHARD_BYTES // (TASK_BLOCKS * BLOCK_BYTES)))


def _opened(name: int, path: str, begin: int, size: int) -> Block:
    with pa.ipc.open_stream(storage.read_part(path, begin, size)) as texts:
        table = texts.read_all().combine_chunks()
    return Block(name, table["doc_id"].to_pylist(), table["flag"].to_numpy(), *text_bytes(table["text"].chunk(0)))


def _blocks(batches: Iterator[pa.RecordBatch], answers: list[tuple[str, type]]) -> Iterator[tuple[int, Block, list[np.ndarray]]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            content = _opened(*(row[name].as_py() for name in ("block", "path", "begin", "size")))
            given = [np.concatenate([np.zeros(0, kind), *(unsqueeze(x["data"].as_py(), kind) for x in sorted(row[name] or [], key=lambda x: x["shard"].as_py()))]) for name, kind in answers]
            yield content.name, content, given
            del content, given
            give_back()


def ask(
    blocks: DataFrame, shards: int, name: str, question: Callable[..., tuple[np.ndarray, list[np.ndarray]]], combine: Callable[..., np.ndarray],
    answers: list[tuple[str, type]], summary: Callable[..., bytes] | None = None,
) -> tuple[DataFrame, list[bytes]]:
    """``blocks`` with the answers to a question in column ``name``, and the summaries of all keys,
    each of a range of them.

    ``question(block, *answers)`` returns distinct keys in ascending order and columns of
    values for them. ``combine(starts, *values)`` gets the values of all blocks, those of a key
    side by side from each of ``starts``, and returns an answer in the place of each."""
    spark = blocks.sparkSession
    bounds = np.array([2**64 * k // shards for k in range(1, shards)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, content, given in _blocks(batches, answers):
            keys, values = question(content, *given)
            cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            rows = []
            for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    rows.append((shard, block, squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), [v.dtype.str for v in values], [squeeze(v[a:b]) for v in values]))
            if rows:
                shard, *others = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *map(pa.array, others)], ["shard", "block", "keys", "kinds", "data"])

    def answer(table: pa.Table) -> pa.Table:
        out = combined(table)
        give_back()
        return out

    def combined(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys = [np.cumsum(unsqueeze(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
        values = [[unsqueeze(d, kind) for d, kind in zip(row.as_py(), kinds.as_py(), strict=True)] for row, kinds in zip(table["data"], table["kinds"], strict=True)]
        # Every block's keys are sorted, so one range of keys after another is put together.
        turns = 1 + sum(map(len, keys)) // ANSWERED_KEYS
        low, high = 2**64 * shard // shards, 2**64 * (shard + 1) // shards
        inner = np.array([low + (high - low) * k // turns for k in range(1, turns)], np.uint64)
        cuts = [[0, *np.searchsorted(k, inner).tolist(), len(k)] for k in keys]
        results: list[list[np.ndarray]] = [[] for _ in keys]
        told = []
        for turn in range(turns):
            spans = [slice(*cut[turn : turn + 2]) for cut in cuts]
            some = np.concatenate([k[span] for k, span in zip(keys, spans, strict=True)])
            if not len(some):
                continue
            order = np.argsort(some, kind="stable")
            some = some[order]
            starts = np.flatnonzero(np.concatenate([[True], some[1:] != some[:-1]]))
            sent = [np.concatenate([v[span] for v, span in zip(column, spans, strict=True)])[order] for column in zip(*values, strict=True)]
            result = combine(starts, *sent)
            back = np.empty_like(result)
            back[order] = result
            for own, part in zip(results, np.split(back, np.cumsum([span.stop - span.start for span in spans])[:-1]), strict=True):
                own.append(part.copy())
            if summary:
                told.append((shard, None, summary(some[starts], starts, *sent)))
        out = [*((shard, block, squeeze(np.concatenate(own))) for block, own in zip(table["block"].to_pylist(), results, strict=True)), *told]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), pa.int64(), pa.binary()), strict=True)], ["shard", "block", "data"])

    folder, tasks = run_folder(spark, name), _tasks(spark, shards)
    requests = blocks.mapInArrow(send, "shard int, block long, keys binary, kinds array<string>, data array<binary>")
    answered = requests.repartitionById(shards, "shard").groupBy("shard").applyInArrow(answer, "shard int, block long, data binary")
    table = f"answers_{uuid.uuid4().hex}"
    answered.repartition(tasks, "block").write.bucketBy(tasks, "block").option("path", folder).option("compression", "none").saveAsTable(table)
    told = spark.table(table)
    told.schema  # resolved now, so the name is no longer needed; the files stay
    spark.sql(f"DROP TABLE {table}")
    summaries = [bytes(r["data"]) for r in told.where("block is null").select("data").collect()] if summary else []
    own = told.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("shard", "data")).alias(name))
    return blocks.join(own.hint("shuffle_hash"), "block", "left"), summaries


def conclude(blocks: DataFrame, result: Callable[..., pa.RecordBatch], schema: str, answers: list[tuple[str, type]]) -> DataFrame:
    """The rows that ``result(block, *answers)`` makes of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, content, given in _blocks(batches, answers):
            yield result(content, *given)

    return blocks.mapInArrow(run, schema)


def visit(blocks: DataFrame, shards: int, rows: DataFrame, result: Callable[[Block, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """The rows that ``result(block, rows)`` makes of ``rows``, each sent to the one that its column
    ``block`` names. They come in batches, and a block without any is not opened."""
    places = [name.split()[0] for name in PLACE.split(", ")]
    both = blocks.select(*places).unionByName(rows, allowMissingColumns=True)
    # A block's place comes first, then its rows.
    dealt = both.repartition(_tasks(blocks.sparkSession, shards), "block").sortWithinPartitions("block", F.col("path").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, content = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column("block").to_numpy()
            cuts = [*np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])).tolist(), len(names)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if batch.column("path")[a].is_valid:
                    place, content = [batch.column(name)[a].as_py() for name in places], None
                    a += 1
                if b > a:
                    content = content or _opened(*place)
                    yield result(content, batch.slice(a, b - a))
        give_back()

    return dealt.mapInArrow(run, schema)
