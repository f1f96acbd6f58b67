"""A Katz back-off model of words, and the log probability of every document under it.

Counts come from the training documents alone. Counts up to ``GOOD_TURING`` are discounted
by Good-Turing's rule, for each length of n-gram apart. What the discounts free goes to the
words never seen after a context, in proportion to their probability after the context without
its first word; the weight that does this is computed exactly, from all words seen after the
context, so that the probabilities sum to one. With h' for h without its first word:

* ``P(w | h) = d(c(h, w)) c(h, w) / c(h)`` for an n-gram that was seen,
* ``P(w | h) = weight(h) P(w | h')`` for others, and ``P(w | h')`` after an unseen context,
* ``P(w) = d(c(w)) c(w) / N``, and what is left is the probability of an unknown word.

Where nothing is discounted, one is added to the total, so that something is left. Counts and
weights are kept in shards by the hash of the n-gram or context (see ``blocks``).

Words lie between ASCII white space, with A-Z as a-z; each document has one end token after
them, so a null or empty text has that token alone. Repeated documents count every time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import blocks
from .textbytes import distinct, token_grams

#: Words of the longest n-gram.
ORDER = 3

#: Highest count that is discounted.
GOOD_TURING = 5

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def tokens(block: blocks.Block, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """``token_grams`` with the length of each n-gram, less one, in its lowest bits."""
    grams, contexts, first = token_grams(block.data, block.offsets, order)
    low = length_bits(order)
    return [g & ~low | np.uint64(k) for k, g in enumerate(grams)], contexts, first


def length_bits(order: int) -> np.uint64:
    return np.uint64(2 ** (order - 1).bit_length() - 1)


def count_question(order: int):
    """Asks for all n-grams, with their counts in the training documents."""

    def question(block: blocks.Block) -> tuple[np.ndarray, list[np.ndarray]]:
        grams, _, first = tokens(block, order)
        learned = np.repeat(~block.flags, np.diff(first))
        keys = distinct(np.concatenate(grams))
        seen = np.sort(np.concatenate([g[learned] for g in grams]))
        counts = np.searchsorted(seen, keys, "right") - np.searchsorted(seen, keys)
        return keys, [counts.astype(np.uint32)]

    return question


def total_and_owner(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Twice the count in all blocks, and one more for the first block that has the key in a
    training document, which speaks for it from then on."""
    sizes = np.diff(np.append(starts, len(counts)))
    total = np.add.reduceat(counts.astype(np.uint64), starts)
    first = np.minimum.reduceat(np.where(counts > 0, np.arange(len(counts)), len(counts)), starts)
    out = 2 * np.repeat(total, sizes)
    out[first[first < len(counts)]] += np.uint64(1)
    return out


def count_summary(order: int):
    """For each length of n-gram: their total, their number, and how many occur 1, 2, ... times."""

    def summary(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> bytes:
        total = np.add.reduceat(counts.astype(np.int64), starts)
        of = [total[(keys & length_bits(order) == k) & (total > 0)] for k in range(order)]
        return np.array([[t.sum(), len(t), *np.bincount(np.minimum(t, GOOD_TURING + 2), minlength=GOOD_TURING + 3)[1:-1]] for t in of], np.int64).tobytes()

    return summary


def good_turing(seen: np.ndarray) -> np.ndarray:
    """What each count from 0 to ``GOOD_TURING`` + 1 is multiplied by; ``seen[r - 1]`` keys occur r times."""
    k = GOOD_TURING
    keep = np.ones(k + 2)
    n = seen.astype(float)
    if not n[: k + 1].all():
        return keep  # too few counts to tell
    most = (k + 1) * n[k] / n[0]
    for r in range(1, k + 1):
        d = ((r + 1) * n[r] / n[r - 1] / r - most) / (1 - most) if most < 1 else 1.0
        keep[r] = d if 0 < d <= 1 else r / (r + 1)
    return keep


class Unigrams:
    """Probabilities of words without context, and the discounts of all n-grams, from the totals
    of the summaries."""

    def __init__(self, summaries: list[bytes], order: int):
        total = sum((np.frombuffer(s, np.int64).reshape(order, -1) for s in summaries), np.zeros((order, GOOD_TURING + 3), np.int64))
        self.tokens, self.words = int(total[0, 0]), int(total[0, 1])
        self.keeps = [good_turing(t[2:]) for t in total]
        freed = sum((1 - self.keeps[0][r]) * r * total[0, 1 + r] for r in range(1, GOOD_TURING + 1))
        self.total = self.tokens + (freed <= 0)
        self.unknown = (self.total - self.tokens + freed) / self.total

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.kept(counts, 0) / self.total, self.unknown)

    def kept(self, counts: np.ndarray, k: int) -> np.ndarray:
        """What the discounts leave of counts of n-grams with k words of context."""
        return self.keeps[k][np.minimum(counts, GOOD_TURING + 1)] * counts


def weigh(starts: np.ndarray, seen: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The total and the weight of each context, as the parts of a complex number."""
    sizes = np.diff(np.append(starts, len(seen)))
    seen, kept, lower = (np.add.reduceat(x, starts) for x in (seen, kept, lower))
    total = seen + (seen - kept < 1e-9 * np.maximum(seen, 1))
    weight = np.where(seen > 0, (1 - kept / total) / np.maximum(1 - lower, 1e-12), 1)
    return np.repeat(total + 1j * weight, sizes)


def score(docs: DataFrame, held_out, order: int = ORDER) -> DataFrame:
    """Learns from the documents that are not held out and scores all; ``train_tokens`` is the
    number of tokens learned from."""
    packed, shards = blocks.pack(docs, held_out)
    packed, summaries = blocks.ask(packed, shards, "counts", count_question(order), total_and_owner, [], count_summary(order))
    unigrams = Unigrams(summaries, order)
    given: list[tuple[str, type]] = [("counts", np.uint64)]

    def probabilities(grams: list[np.ndarray], contexts: list[np.ndarray], counts: np.ndarray, weights: tuple[np.ndarray, ...]):
        """Each token's probability after as many words of context as there are ``weights`` for,
        and the count of each token."""
        keys = distinct(np.concatenate(grams))
        of_word = (counts[np.searchsorted(keys, grams[0])] >> np.uint64(1)).astype(np.int64)
        p = unigrams(of_word)
        for k, known in enumerate(weights, 1):
            seen = (counts[np.searchsorted(keys, grams[k])] >> np.uint64(1)).astype(np.int64)
            about = known[np.searchsorted(distinct(contexts[k]), contexts[k])]
            p = np.where(seen > 0, unigrams.kept(seen, k) / np.maximum(about.real, 1), about.imag * p)
        return p, of_word

    def context_question(k: int):
        """Asks for the contexts of k words, with what was seen after them."""

        def question(block: blocks.Block, counts: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
            grams, contexts, _ = tokens(block, order)
            lower, _ = probabilities(grams, contexts, counts, weights)
            each, one = np.unique(grams[k], return_index=True)
            count = counts[np.searchsorted(distinct(np.concatenate(grams)), each)]
            own = count & np.uint64(1) == 1
            one, seen = one[own], (count[own] >> np.uint64(1)).astype(np.int64)
            keys = distinct(contexts[k])
            at = np.searchsorted(keys, contexts[k][one])
            return keys, [np.bincount(at, s, len(keys)) for s in (seen, unigrams.kept(seen, k), lower[one])]

        return question

    for k in range(1, order):
        packed, _ = blocks.ask(packed, shards, f"contexts{k}", context_question(k), weigh, given)
        given = [*given, (f"contexts{k}", np.complex128)]

    def scores(block: blocks.Block, counts: np.ndarray, *weights: np.ndarray) -> pa.RecordBatch:
        grams, contexts, first = tokens(block, order)
        p, of_word = probabilities(grams, contexts, counts, weights)
        base = np.log10((of_word + 1) / (unigrams.tokens + unigrams.words + 1))
        known, base, own = (np.add.reduceat(x, first[:-1]) for x in ((of_word > 0).astype(np.int64), base, np.log10(p)))
        columns = [pa.array(block.doc_ids, pa.int64()), pa.array(block.flags), *map(pa.array, (np.diff(first), known, base, own))]
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SCORES.split(", ")])

    return blocks.conclude(packed, scores, SCORES, given).withColumn("train_tokens", F.lit(unigrams.tokens).cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
