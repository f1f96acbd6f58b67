"""Token-id files: frequent ids take one byte, and documents follow in ascending id order.

Ids are replaced by their rank by frequency over all documents, so that the most frequent
256 need one byte. Each rank is stored in 1 to 4 bytes; two bits for each of them, four to a
control byte, stand apart from the data, so numpy decodes a whole block by table lookup.

A folder holds ``ranks`` (the ids, most frequent first, as 32-bit integers) and data files,
each a series of blocks: three 64-bit counts (documents, ids, data bytes), the document ids,
a byte for each that says whether it is set, the number of ids of each document, the control
bytes, the data. All integers are little-endian. Documents are split over files by ranges
of (document id, content), so no document id can overfill a file.

Every document ends with ``end_id``, so a null or empty text is one id long. Rows that
repeat a document id are all kept, side by side; null document ids come first.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from . import storage
from .blocks import squeeze, unsqueeze
from .bpe import PieceEncoder, flattened

#: A block is closed once it has this many ids.
BLOCK_IDS = 1_000_000

#: Documents whose ids are counted at a time.
COUNTED_DOCS = 500

#: Most pieces that are encoded as one text.
JOINED_PIECES = 1000

_HEAD = "<QQQ"
_SIZES = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)
_PLACES = np.arange(4, dtype=np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """32-bit values as control bytes and data bytes."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[_PLACES < sizes[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack`` stored."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    values = np.zeros((count, 4), np.uint8)
    values[_PLACES < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return values.reshape(-1).view("<u4")


class WordTokenizer:
    """The contents of a tokenizer file; workers build the tokenizer on first use."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes each id stands for: byte-level vocabularies have a character for each."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has. A call costs more than a short piece, so
        pieces are put together where a text may be cut, and told apart by the bytes of their ids.
        Should those not add up, each piece is encoded alone."""
        encode = lambda texts: flattened([x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        joins = [x[0] in " \t\n\v\f\r" and not before[-1].isspace() for before, x in pairwise(pieces)]
        cuts = [0, *(i for i, joined in enumerate(joins, 1) if not joined or i % JOINED_PIECES == 0), len(pieces)]
        flat, _ = encode(["".join(pieces[a:b]) for a, b in pairwise(cuts)])
        ends = np.cumsum(self._token_bytes[flat])
        wanted = np.cumsum([len(x.encode()) for x in pieces], dtype=np.int64)
        last = np.searchsorted(ends, wanted)
        if len(pieces) and (not len(ends) or ends[-1] != wanted[-1] or (ends[last] != wanted).any()):
            return encode(pieces)
        return flat, np.diff(last, prepend=-1)

    @cached_property
    def encode_texts(self) -> PieceEncoder:
        return PieceEncoder(self.encode_pieces)


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str, end_id: int) -> Column:
    """The ids of a text column with ``end_id`` after them, as ``squeeze`` stores 32-bit integers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(WordTokenizer(f.read()))

    def encode(texts: pa.Array) -> pa.Array:
        ids = shared.value.encode_texts(texts)
        end, cuts = np.array([end_id], np.int32), np.cumsum(ids.value_lengths().to_numpy())
        each = np.split(ids.flatten().to_numpy(), cuts[:-1]) if len(ids) else []
        return pa.array([squeeze(np.concatenate([x, end])) for x in each], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids of the column ``ids``, most frequent first; as many as the vocabulary has at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, COUNTED_DOCS):
                some = batch.column("ids").slice(i, COUNTED_DOCS).to_pylist()
                found = np.bincount(np.concatenate([unsqueeze(x, np.int32) for x in some]), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()], "<u4")


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Writes ``doc_id`` and ``ids`` (as ``token_ids`` has them) to ``folder``. Returns the files in order:
    ``file``, ``path``, ``n_docs``, ``n_ids`` and ``start``, the ids in all files before it."""
    ids = by_frequency(tokens)
    with storage.create(f"{folder}/ranks") as f:
        f.write(ids.tobytes())
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def ranked(ids: pa.Array) -> pa.Array:
        """The ranks of each document's ids, small enough to be dealt out."""
        return pa.array([squeeze(shared.value[unsqueeze(x, np.int32)]) for x in ids.to_pylist()], pa.binary())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n_docs, n_ids, part, out = f"{folder}/{uuid.uuid4().hex}.ids", 0, 0, 0, None
        docs: list[int | None] = []
        values: list[np.ndarray] = []
        held = 0

        def flush() -> None:
            nonlocal n_docs, n_ids, held
            flat = np.concatenate(values)
            control, data = pack(flat)
            out.write(struct.pack(_HEAD, len(docs), len(flat), len(data)))
            for x in (np.array([d or 0 for d in docs], "<i8"), np.array([d is not None for d in docs], np.uint8), np.array([len(v) for v in values], "<i8")):
                out.write(x.tobytes())
            out.write(control)
            out.write(data)
            n_docs, n_ids, held = n_docs + len(docs), n_ids + len(flat), 0
            docs.clear()
            values.clear()

        for batch in batches:
            if out is None and batch.num_rows:
                out, part = storage.create(path), batch.column("part")[0].as_py()
            for doc, ranks in zip(batch.column("doc_id").to_pylist(), batch.column("ranks").to_pylist(), strict=True):
                docs.append(doc)
                values.append(unsqueeze(ranks, np.uint32))
                held += len(values[-1])
                if held >= BLOCK_IDS:
                    flush()
        if out is not None:
            if docs:
                flush()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    content = F.xxhash64("ranks")
    packed = tokens.select("doc_id", F.arrow_udf(ranked, "binary")("ids").alias("ranks"))
    ordered = packed.repartitionByRange("doc_id", content).sortWithinPartitions("doc_id", content)
    files = ordered.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(write, "part long, path string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return tokens.sparkSession.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (the ids of all documents before
    it), ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with storage.read(f"{folder}/ranks") as f:
            ids = np.frombuffer(f.read(), "<u4")
        for row in (x for batch in batches for x in batch.to_pylist()):
            start = row["start"]
            with storage.read(row["path"]) as f:
                while head := f.read(struct.calcsize(_HEAD)):
                    n_docs, n_ids, n_data = struct.unpack(_HEAD, head)
                    docs, known, sizes = (np.frombuffer(f.read(n_docs * np.dtype(t).itemsize), t) for t in ("<i8", np.uint8, "<i8"))
                    flat = ids[unpack(f.read(-(-n_ids // 4)), f.read(n_data), n_ids)]
                    ends = np.cumsum(sizes)
                    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n_docs, [None, pa.py_buffer(np.concatenate([[0], 4 * ends])), pa.py_buffer(flat)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, mask=known == 0), pa.array(start + ends - sizes), pa.array(sizes), values.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += int(ends[-1])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_to_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Tokenizes ``doc_id`` and ``text`` once, and writes the ids to files in ``folder``."""
    spark = docs.sparkSession
    ids = token_ids(spark, F.col("text"), tokenizer_file, end_id)
    docs.select("doc_id", ids.alias("ids")).write.option("compression", "none").parquet(f"{folder}/tokens")
    return write_token_files(spark.read.parquet(f"{folder}/tokens"), folder)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of every document to token files, and reads from them where each
    document starts, its length, and a checksum of its ids."""
    out = run_folder(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = tokenize_to_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), out)
    return read_token_files(files, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
