"""Tokenizers and token files, against the libraries and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from dimsync.llm import bpe, token_files
from dimsync.llm.token_counts import CountTree, apply_edits, count_tokens


@pytest.fixture(scope="module")
def codec():
    return bpe.read_codec(bpe.default_rank_file())


@pytest.fixture(scope="module")
def plain(codec):
    return codec._encodings[0]


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, rows, codec, plain):
    encoded = bpe.encode_documents(docs)
    found = encoded.withColumn("bytes", bpe.decode_column(spark, "token_ids", codec)).collect()
    texts = {}
    for r in rows:
        texts.setdefault(r[0], set()).add(r[1] or "")
    assert len(found) == len(rows)
    for r in found:
        text = bytes(r["bytes"]).decode()
        assert text in texts[r["doc_id"]]
        assert r["token_ids"] == plain.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 5000 + "x", "a" + "\n" * 5000, "ab\n" * 60_000, "　" * 1500 + "'s 12", "a" + " " * 1_000_000 + "b"])
def test_long_white_space(codec, plain, text):
    ids = codec.encode(text)
    assert codec.decode(ids) == text.encode()
    if len(text) < 500_000:
        assert ids == plain.encode_ordinary(text)


def test_packed_integers():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1] * 3, np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_token_files_hold_the_documents_in_order(docs, rows, plain, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.tokenize_to_files(docs, tokenizer, str(tmp_path))
    found = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    key = lambda i: (i is not None, i or 0)
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=key)
    start = 0
    for r in found:
        assert (r["start"], 4 * r["n_tokens"]) == (start, len(r["ids"]))
        start += r["n_tokens"]
    got = sorted((key(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    assert got == sorted((key(r[0]), [*plain.encode_ordinary(r[1] or ""), 0]) for r in rows)


def test_pieces_are_encoded_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_files.WordTokenizer(f.read())
    library, given = tokenizer._tokenizer, []

    class Counted:
        get_vocab = library.get_vocab

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    tokenizer._tokenizer = Counted()
    spaces = ["\u00a0", "\u0085", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000", "  ", "\n\t", "\x1c", " "]
    texts = [" ".join(f"word{i}é{i % 7}'s," for i in range(3000)), None, "", "x  ", *(f"à{s} b{s}c {s}{s}" for s in spaces), "<|endoftext|> x"]
    for _ in range(2):
        found = tokenizer.encode_texts(pa.array(texts)).to_pylist()
        assert found == [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert len(given) < 100


def test_edited_counts_equal_counting_again(codec):
    r = random.Random(1)
    for _ in range(60):
        text = "".join(r.choice(["the ", "of", " x", "\n", "  ", "é", "'s ", "12", "a" * 9]) for _ in range(r.choice([0, 3, 900])))
        tree = CountTree.of(text, codec)
        for _ in range(6):
            start = r.randint(0, len(text) + 3)
            end, new = start + r.choice([0, 1, 9, 700]), "".join(r.choice([" ", "ab", "\n", "7"]) for _ in range(r.choice([0, 1, 600])))
            expected = text[:start] + new + text[max(min(end, len(text)), start) :]
            text, _ = tree.edit(text, start, end, new, codec)
            assert text == expected
            assert tree.sums[1].tolist() == [len(text), len(codec.encode(text))]


def test_edits_with_nulls(spark, codec):
    rows = [(1, "one two three", [(0, 3, "1"), None, (None, None, None)]), (2, None, [(0, 5, "new")]), (3, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    found = {r["doc_id"]: r["edited"] for r in apply_edits(count_tokens(docs, codec), codec).collect()}
    assert [found[i]["text"] for i in (1, 2, 3)] == ["1 two three", "new", "x"]
