"""Rejects documents by simple counts and by their perplexity.

The language model is a modified Kneser-Ney model of word n-grams, in which A-Z and a-z differ.
All documents are counted. Counts and contexts lie in shards by the hash of the n-gram (see
``blocks``), so the model grows with the corpus and no task holds it whole. The discounts stand
in for what a document adds to its own counts. With longer n-grams they do so less well: rare
words then predict each other, and poor documents come to look like good ones.

A document passes if its perplexity lies within its language's band: the median over the
language's documents that pass the simple rules, plus and minus ``BAND_WIDTH`` median
absolute deviations, taken on the logarithm. The fewer such documents a language has, the
wider is its band. With fewer than ``BAND_DOCS``, or if most are the same, no band can be told,
and the language's documents pass. A document of no stated language may be of any, so it passes
between the lowest and the highest end of all bands.

Null and empty texts have no words, so they fail the simple rules. Repeated documents each
get their own result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small, written_once
from . import blocks
from .textbytes import SPACED, byte_class, distinct, mix, split_words, token_grams

ORDER = 2
BAND_WIDTH = 5.0
BAND_DOCS = 10

#: Fewest words, and most repeated words in a hundred.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_LINES = byte_class(b"\n")
_SYMBOLS = ~byte_class(b"#*$%&|<>")
RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, nats double, n_scored long"


#: What is known of an n-gram: twice its count, and one more in the block that speaks for it;
#: the counts of all that follows it, and what the discounts take from them.
KNOWN = np.dtype([("n", np.uint64), ("total", np.uint64), ("taken", np.float64)])


def combine(starts: np.ndarray, n: np.ndarray, total: np.ndarray, taken: np.ndarray) -> np.ndarray:
    known = np.empty(len(starts), KNOWN)
    known["n"] = 2 * np.add.reduceat(n, starts)
    known["total"] = np.add.reduceat(total, starts)
    known["taken"] = np.add.reduceat(taken, starts)
    known = np.repeat(known, np.diff(np.append(starts, len(n))))
    known["n"][starts] += np.uint64(1)
    return known


def count_summary(keys: np.ndarray, starts: np.ndarray, n: np.ndarray, *_: np.ndarray) -> bytes:
    """The total of all counts, how many there are, and how many are 1, 2, 3 and 4."""
    total = np.add.reduceat(n, starts).astype(np.int64)
    total = total[total > 0]
    return np.array([total.sum(), len(total), *np.bincount(np.minimum(total, 5), minlength=6)[1:5]], np.int64).tobytes()


class Discounts:
    """What is taken from the counts of one length, from the totals of the summaries."""

    def __init__(self, summaries: list[bytes]):
        self.total, self.distinct, *seen = sum((np.frombuffer(s, np.int64) for s in summaries), np.zeros(6, np.int64)).tolist()
        n1, n2, n3, n4 = (max(1, n) for n in seen)
        y = n1 / (n1 + 2 * n2)
        self.by_count = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.99, 1.99, 2.99])
        self.taken = float(self.by_count[1:] @ [seen[0], seen[1], self.distinct - seen[0] - seen[1]])

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return self.by_count[np.minimum(counts, 3).astype(int)]


def asked(grams: list[np.ndarray], contexts: list[np.ndarray], k: int) -> np.ndarray:
    """The distinct n-grams of k tokens in a block, and what longer ones have before their last."""
    return distinct(np.concatenate([grams[k - 1], *contexts[k : k + 1]]))


def count_question(order: int, k: int, above: Discounts | None):
    """Asks for the n-grams of k tokens. The longest are counted as they occur; of shorter ones
    counts how many different tokens stand before them. ``above`` is for those one token longer."""

    def question(block: blocks.Block, *longer: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        grams, contexts, _ = token_grams(block.data, block.offsets, order, fold=False)
        if above is None:
            keys, n = np.unique(grams[-1], return_counts=True)
            return keys, [n.astype(np.uint64), np.zeros(len(keys), np.uint64), np.zeros(len(keys))]
        keys = asked(grams, contexts, k)
        each, one = np.unique(grams[k], return_index=True)
        known = longer[-1]["n"][np.searchsorted(asked(grams, contexts, k + 1), each)]
        own = known & np.uint64(1) == 1
        one, counts = one[own], known[own] >> np.uint64(1)
        end, context = np.searchsorted(keys, grams[k - 1][one]), np.searchsorted(keys, contexts[k][one])
        n, total = np.bincount(end, minlength=len(keys)), np.bincount(context, counts, len(keys))
        return keys, [n.astype(np.uint64), total.astype(np.uint64), np.bincount(context, above(counts), len(keys))]

    return question


def measure_all(docs: DataFrame, order: int, lang: Column) -> DataFrame:
    """``doc_id``, ``lang``, and the ``RULES`` of each document."""
    packed, shards = blocks.pack(docs, lang)
    discounts: dict[int, Discounts] = {}
    answers: list[tuple[str, type]] = []
    for k in range(order, 0, -1):
        packed, summaries = blocks.ask(packed, shards, f"grams{k}", count_question(order, k, discounts.get(k + 1)), combine, answers, count_summary)
        answers = [*answers, (f"grams{k}", KNOWN)]
        discounts[k] = Discounts(summaries)

    def result(block: blocks.Block, *known: np.ndarray) -> pa.RecordBatch:
        grams, contexts, first = token_grams(block.data, block.offsets, order, fold=False)
        p = np.full(len(grams[0]), 1 / (discounts[1].distinct + 1))
        total, taken = discounts[1].total, discounts[1].taken
        for k in range(1, order + 1):
            own = known[order - k]
            n = own["n"][np.searchsorted(asked(grams, contexts, k), grams[k - 1])] >> np.uint64(1)
            if k > 1:
                about = known[order - k + 1][np.searchsorted(asked(grams, contexts, k - 1), contexts[k - 1])]
                total, taken = about["total"], about["taken"]
            p = (n - discounts[k](n) + taken * p) / total
        counts = measure(block.data, block.offsets)
        scored = np.where(counts[0] > 0, np.diff(first), 0)
        columns = [pa.array(block.doc_ids, pa.int64()), pa.array(block.flags, pa.string()), *map(pa.array, (*counts, np.add.reduceat(-np.log(p), first[:-1]), scored))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *(x.split()[0] for x in RULES.split(", "))])

    return blocks.conclude(packed, result, f"doc_id long, lang string, {RULES}", answers)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts of each text."""
    words = split_words(data, offsets, SPACED)
    n = len(offsets) - 1
    at, grams = words.grams(words.hashes(fold=False), 3)
    twice = at[_repeated(grams, words.text_of[at])[0]]
    covered = np.zeros(len(words.starts) + 3, bool)
    for k in range(3):
        covered[twice + k] = True
    lines = split_words(data, offsets, _LINES)
    spaced = np.concatenate([[0], np.cumsum(SPACED[data])])
    with_word = np.flatnonzero(spaced[lines.ends] > spaced[lines.starts])
    of_line = lines.text_of[with_word]
    later = _repeated(lines.hashes(fold=False)[with_word], of_line)[1]
    counts = [words.counts, _sums(SPACED[data] & (data & 0xC0 != 0x80), offsets), _sums(_SYMBOLS[data], offsets),
              np.bincount(of_line[later], minlength=n), _sums(covered[: len(words.starts)], words.first)]
    return [c.astype(np.int64) for c in counts]


def _repeated(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which of them are not the first."""
    order = np.argsort(mix(hashes + text_of.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), kind="stable")
    same = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])])[: len(order)]
    return order[same | np.append(same[1:], False)[: len(order)]], order[same]


def apply_rules(docs: DataFrame, order: int = ORDER, band_width: float = BAND_WIDTH, lang: Column | None = None) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``perplexity`` (of a word) and ``kept``."""
    measured = measure_all(docs, order, F.coalesce(lang if lang is not None else F.col("lang"), F.lit("")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    scored = written_once(measured.withColumns({"base_failed": failed, "log_perplexity": F.try_divide("nats", "n_scored")}), "quality-rules")
    return scored.join(broadcast_if_small(bands(scored, band_width)), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(True))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
    )


def bands(scored: DataFrame, width: float) -> DataFrame:
    """``low`` and ``high`` of each language that has a band."""
    good = scored.where("not base_failed and log_perplexity is not null")
    off = F.abs(F.col("log_perplexity") - F.col("middle"))
    middles = good.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5).alias("middle"), F.count("*").alias("n")).where(F.col("n") >= BAND_DOCS)
    own = good.join(broadcast_if_small(middles), "lang").groupBy("lang", "middle", "n").agg(F.percentile_approx(off, 0.5).alias("spread")).where("spread > 0")
    # Median and spread of n documents are off by about one part in the root of n.
    reach = width * F.col("spread") * (1 + 3 / F.sqrt("n"))
    told = written_once(own.select("lang", (F.col("middle") - reach).alias("low"), (F.col("middle") + reach).alias("high")), "bands")
    low, high = told.agg(F.min("low"), F.max("high")).first()
    ends = told.sparkSession.range(1).select(F.lit("").alias("lang"), F.lit(low).cast("double").alias("low"), F.lit(high).cast("double").alias("high"))
    return told.where("lang <> ''").union(ends)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet"))
