"""The language models, the classifier and the rules."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimsync.llm import language_model, quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_and_base_scores(docs, rows):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    tokens = [[*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or "")), None] for r in rows]
    seen = Counter(t for r, ts in zip(rows, tokens, strict=True) if r[0] is None or r[0] % 5 for t in ts)
    total = seen.total()
    expected = Counter((r[0], len(t), sum(seen[x] > 0 for x in t), round(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in t), 5)) for r, t in zip(rows, tokens, strict=True))
    found = language_model.score(docs, held_out).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 5)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {total}
    assert all(math.isfinite(r["score"]) for r in found)


def test_probabilities_after_each_context_sum_to_one(spark):
    """Texts of one and two words give the probabilities of a model of pairs away. With p(b) for b at the
    start of a text, one(b) = p(b) P(end | b) and two(a, b) = p(a) P(b | a) P(end | b). If all
    that may follow a has a sum of one, then p(a) = one(a) + the sum over b of two(a, b) p(b) /
    one(b); and the p(b) and an empty text's probability have a sum of one."""
    train = [(i, t) for i, t in enumerate(["a b", "a b", "a c", "b a a", "c c b d", "d", "a b c d e f g", ""] * 3)]
    words = ["a", "b", "c", "d", "e", "f", "g", "unknown"]
    asked = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    docs = spark.createDataFrame(train + [(1000 + i, t) for i, t in enumerate(asked)], "doc_id long, text string")
    scores = {r["doc_id"]: 10 ** r["score"] for r in language_model.score(docs, F.col("doc_id") >= 1000, order=2).collect()}
    empty, *rest = (scores[1000 + i] for i in range(len(asked)))
    one, two = np.array(rest[: len(words)]), np.array(rest[len(words) :]).reshape(len(words), -1)
    equations = np.vstack([np.eye(len(words)) - two / one, np.ones(len(words))])
    right = np.append(one, 1 - empty)
    p = np.linalg.lstsq(equations, right, rcond=None)[0]
    assert np.allclose(equations @ p, right, atol=1e-9)
    assert (p > 0).all()


def plain_katz(texts, order):
    """The probability of a token after a context, with plain dictionaries."""
    seen = [Counter(t[i - k : i + 1] for t in texts for i in range(order - 1, len(t))) for k in range(order)]
    keep = [language_model.good_turing(np.array([sum(c == r for c in s.values()) for r in range(1, 7)])) for s in seen]
    kept = lambda gram: keep[len(gram) - 1][min(seen[len(gram) - 1][gram], 6)] * seen[len(gram) - 1][gram]

    @cache
    def context(h):
        """The total after h, and the weight of what was not seen after it."""
        after = [g for g in seen[len(h)] if g[:-1] == h]
        total, left = sum(seen[len(h)][g] for g in after), sum(map(kept, after))
        total += total - left < 1e-9 * max(total, 1)
        if not h:
            return total, 1 - left / total
        return total, (1 - left / total) / (1 - sum(p(g[1:]) for g in after)) if after else 1

    @cache
    def p(gram):
        total, weight = context(gram[:-1])
        if seen[len(gram) - 1][gram]:
            return kept(gram) / total
        return weight * p(gram[1:]) if len(gram) > 1 else weight

    return p, [g[0] for g in seen[0]]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_katz_backs_off_step_by_step(spark, order):
    r = np.random.default_rng(8)
    texts = [" ".join(r.choice(list("abcdefghijklmnop"), r.integers(0, 9), p=np.arange(16, 0, -1) / 136)) for _ in range(300)]
    tokens = [("<",) * (order - 1) + (*t.split(), ">") for t in texts]
    p, words = plain_katz(tokens[:200], order)
    for t in tokens[200:220]:
        assert sum(p((*t[: order - 1], w)) for w in [*words, "unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    options = {} if order == 3 else {"order": order}
    found = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.col("doc_id") >= 200, **options).collect()}
    assert found == pytest.approx({i: sum(math.log10(p(t[j - order + 1 : j + 1])) for j in range(order - 1, len(t))) for i, t in enumerate(tokens)})


def plain_kneser_ney(texts, order):
    """The probability of a token after a context, with plain dictionaries."""
    counts = Counter(t[i : i + order] for t in texts for i in range(len(t) - order + 1))
    levels = [counts]
    for _ in range(1, order):
        levels.insert(0, Counter(g[1:] for g in levels[0]))
    tables = []
    for level in levels:
        n1, n2, n3, n4 = (max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        off = [0, *(min(max(d, 0.1), k + 0.99) for k, d in enumerate(found))]
        total, taken = Counter(), Counter()
        for g, c in level.items():
            total[g[:-1]] += c
            taken[g[:-1]] += off[min(c, 3)]
        tables.append((level, off, total, taken))

    def p(gram):
        if not gram:
            return 1 / (len(levels[0]) + 1)
        level, off, total, taken = tables[len(gram) - 1]
        if not total[gram[:-1]]:
            return p(gram[1:])
        c = level[gram]
        return (c - off[min(c, 3)] + taken[gram[:-1]] * p(gram[1:])) / total[gram[:-1]]

    return p, [g[0] for g in levels[0]]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_kneser_ney_against_plain_loops(docs, rows, order):
    texts = [("<",) * (order - 1) + (*WORD.findall(r[1] or ""), ">") for r in rows]
    p, words = plain_kneser_ney(texts, order)
    for context in [t[i : i + order - 1] for t in texts[:3] for i in range(3)]:
        assert sum(p((*context, w)) for w in [*words, "unknown"]) == pytest.approx(1)
    expected = Counter()
    for r, t in zip(rows, texts, strict=True):
        grams = [t[i : i + order] for i in range(len(t) - order + 1)]
        expected[r[0], round(sum(-math.log(p(g)) for g in grams) / len(grams), 6) if len(grams) > 1 else None] += 1
    found = quality_rules.apply_rules(docs, order).collect()
    assert Counter((r["doc_id"], r["perplexity"] and round(math.log(r["perplexity"]), 6)) for r in found) == expected


def test_rule_counts(docs, rows):
    expected = Counter()
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        grams = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(grams)
        again = {k + d for k, g in enumerate(grams) if often[g] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed] += 1
    found = quality_rules.apply_rules(docs).collect()
    assert Counter(tuple(r)[:7] for r in found) == expected
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert any(r["kept"] for r in found)


def test_small_languages_are_not_judged_by_large_ones(spark):
    """Perplexities made up: a large language, two small ones far from it, copies, and no language."""
    r = np.random.default_rng(4)
    groups = {"en": (2, 400), "fr": (4, 25), "is": (5, 3), "": (4, 12)}
    rows = [(lang, False, float(x)) for lang, (middle, n) in groups.items() for x in r.normal(middle, 0.05, n)]
    rows += [("fr", False, 9.0), *[("da", False, 3.0)] * 20, ("da", False, 3.1)]
    found = {b["lang"]: b for b in quality_rules.bands(spark.createDataFrame(rows, "lang string, base_failed boolean, log_perplexity double"), 8).collect()}
    kept = lambda lang, x: lang not in found or found[lang]["low"] <= x <= found[lang]["high"]
    assert [x for x in rows if not kept(x[0], x[2])] == [("fr", False, 9.0)]
    assert not kept("en", 4.0)
    assert kept("", 2.0)


def test_held_out_documents_are_told_apart(spark):
    """Made-up prose, and the same with symbols after each word."""
    r = np.random.default_rng(3)
    prose = lambda: " ".join(r.choice(["river", "stone", "walks", "under", "green", "light", "of", "the"], 60))
    rows = [(i, prose() if i % 2 else prose().replace(" ", " ## "), i % 2) for i in range(160)]
    table = spark.createDataFrame([*rows, (None, None, None), (500, "", None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id < 80")
    scored = table.withColumn("score", quality_classifier.quality_score(table, labels)).collect()
    assert all(0 <= x["score"] <= 1 for x in scored)
    assert np.mean([(x["score"] >= 0.5) == x["quality"] for x in scored if x["quality"] is not None and x["doc_id"] >= 80]) > 0.95
    assert {x["score"] for x in table.withColumn("score", quality_classifier.quality_score(table, labels.limit(0))).collect()} == {0.5}
