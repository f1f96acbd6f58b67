"""Byte-level BPE encoding and decoding of text columns with tiktoken and a local rank file.

The split pattern's matches never hold a white-space character after another character, so
a text may be cut before any white space that follows other text. Long texts are encoded
in such parts. A long run of white space would overflow the pattern's matcher; such a run
is one match but for its last character, and is merged without the pattern.

A null text counts as an empty one and has no tokens. Ids decode to exactly the bytes that
were encoded, also where a token ends inside a character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import SPACED, lists, text_bytes, text_groups

#: How the vocabulary's texts were split before their bytes were merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of Unicode's White_Space, as the pattern's \s has them.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: Longest part (characters) that is encoded at once, if it can be cut.
PART_CHARS = 50_000

#: Distinct pieces whose ids a worker keeps; beyond it, it starts anew.
KEPT_PIECES = 1_200_000

_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_LONG_SPACE = re.compile(f"[{SPACE}]{{1000,}}")

#: The UTF-8 bytes of white space beyond ASCII, as numbers.
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if re.match(f"[{SPACE}]", c)]


class Codec:
    """A tokenizer made of the contents of a rank file; workers build it on first use."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.rank_lines, self.pattern = ranks, pattern

    def __getstate__(self) -> dict:
        return {"rank_lines": self.rank_lines, "pattern": self.pattern}

    @cached_property
    def _encodings(self):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.rank_lines.splitlines())}
        return [tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for name, pattern in (("ranks", self.pattern), ("unsplit", "(?s:.+)"))]

    def encode(self, text: str) -> list[int]:
        split, unsplit = self._encodings
        if len(text) < 1000:
            return split.encode_ordinary(text)
        ids: list[int] = []
        for part, is_space in parts(text):
            ids += (unsplit if is_space else split).encode_ordinary(part)
        return ids

    @cached_property
    def encode_texts(self) -> PieceEncoder:
        return PieceEncoder(lambda pieces: flattened(list(map(self.encode, pieces))))

    def decode(self, ids: list[int]) -> bytes:
        return self._encodings[0].decode_bytes(ids)


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """The text in parts that can be encoded apart, and whether a part is one long match
    of white space."""
    at = 0
    for run in _LONG_SPACE.finditer(text):
        yield from ((x, False) for x in _between(text, at, run.start()))
        at = run.end() if run.end() == len(text) else run.end() - 1
        yield text[run.start() : at], True
    yield from ((x, False) for x in _between(text, at, len(text)))


def _between(text: str, at: int, end: int, size: int = PART_CHARS) -> Iterator[str]:
    while end - at > size and (cut := _CUT.search(text, at + size, end)):
        yield text[at : cut.start()]
        at = cut.start()
    if at < end:
        yield text[at:end]


def parts_of(text: str, size: int) -> Iterator[str]:
    """The text in parts of about ``size`` characters that no token reaches across."""
    return _between(text, 0, len(text), size)


def flattened(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, one list after another, and the length of each list."""
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin: the texts themselves, and each ASCII white space in them
    that follows a character other than white space."""
    spaces = np.flatnonzero(~SPACED[data])
    spaces = spaces[spaces > 0]
    before = data[spaces - 1]
    cut = SPACED[before]
    wide = np.flatnonzero(before >= 0x80)
    at = spaces[wide]
    last = (data[np.maximum(at - 3, 0)].astype(int) << 16) + (data[np.maximum(at - 2, 0)].astype(int) << 8) + data[at - 1]
    cut[wide] = ~(np.isin(last, _WIDE_SPACES) | np.isin(last & 0xFFFF, _WIDE_SPACES))
    begins = np.zeros(len(data) + 1, bool)
    begins[spaces[cut]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class PieceEncoder:
    """Encodes many texts. Words repeat a great deal, so each distinct piece between two places
    where texts may be cut is encoded once, and its ids are kept for the texts that follow.
    ``encode`` returns the ids of some pieces as ``flattened`` does."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.flat, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(self._group, text_groups(texts))])

    def _group(self, texts: pa.Array) -> pa.ListArray:
        if len(self.known) > KEPT_PIECES:
            self._forget()
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)])
        found = pc.index_in(pieces, self.known)
        new = pieces.filter(found.is_null()).dictionary_encode()
        order = found.fill_null(0).to_numpy().copy()
        order[found.is_null().to_numpy(zero_copy_only=False)] = new.indices.to_numpy() + len(self.known)
        flat, sizes = self.encode(new.dictionary.cast(pa.large_string()).to_pylist())
        self.known = pa.concat_arrays([self.known, new.dictionary])
        self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes.astype(np.int32)])
        begins = np.cumsum(self.sizes) - self.sizes
        each = self.sizes[order]
        ends = np.concatenate([[0], np.cumsum(each)])
        taken = np.repeat(begins[order] - ends[:-1], each) + np.arange(ends[-1])
        return lists(self.flat[taken], np.diff(ends[np.searchsorted(starts, offsets)]))


def read_codec(rank_file: str, pattern: str = PATTERN) -> Codec:
    with open(rank_file, "rb") as f:
        return Codec(f.read(), pattern)


def encode_column(spark: SparkSession, text: str | Column, codec: Codec) -> Column:
    """The token ids of a text column, as an array."""
    shared = spark.sparkContext.broadcast(codec)

    return F.arrow_udf(lambda texts: shared.value.encode_texts(texts), "array<int>")(text)


def decode_column(spark: SparkSession, ids: str | Column, codec: Codec) -> Column:
    """The bytes of an array column of token ids; null ids decode to null."""
    shared = spark.sparkContext.broadcast(codec)

    def decode(ids: pa.Array) -> pa.Array:
        flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        values = [shared.value.decode(x.tolist()) for x in np.split(flat, ends[:-1])] if len(ids) else []
        return pa.array(values, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(decode, "binary")(ids)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    codec = read_codec(rank_file or default_rank_file())
    return docs.select("doc_id", encode_column(docs.sparkSession, F.col("text"), codec).alias("token_ids"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids, and returns digests of both."""
    codec = read_codec(default_rank_file())
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    decoded = encoded.withColumn("bytes", decode_column(spark, "token_ids", codec))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
