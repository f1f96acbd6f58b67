"""Operators that compare documents, against plain loops over the same rows."""

import re
from collections import Counter

import numpy as np

from dimsync.llm import blocks
from dimsync.llm.decontaminate import cut_passages, drop_contaminated, find_overlaps
from dimsync.llm.near_duplicates import find_near_duplicates, keep_one_of_each, levels_of, send_texts, similar_pairs
from dimsync.llm.repeated_passages import cut_repeats, find_repeats, trigger_question

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = [shingles(r[1]) for r in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    names = {p: min((r[0] for r, q in zip(rows, part, strict=True) if q == p and r[0] is not None), default=None) for p in part}
    return part, Counter((r[0], len(s), names[p]) for r, s, p in zip(rows, sets, part, strict=True))


def test_components_equal_all_pairs(docs, rows):
    found = find_near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected_components(rows)[1]


def test_one_document_of_each_component_stays(docs, rows):
    part, _ = expected_components(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    wordless = sum(not shingles(r[1]) for r in rows)
    assert kept.count() == wordless + len({p for p, r in zip(part, rows, strict=True) if shingles(r[1])})


def test_near_copies_far_from_their_leader_are_found(spark):
    """A chain in which each text is close to the next one only."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:k] + [f"new{i}" for i in range(k)] + words[2 * k :]) for k in range(0, 60, 6)]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected_components(rows)[1]


def test_a_text_is_sent_once_to_all_it_is_compared_with(spark):
    base = " ".join(f"w{i}" for i in range(100))
    packed, shards = blocks.pack(spark.createDataFrame([(1, base), (2, base + " x"), (3, "y " + base), (4, "else")], "doc_id long, text string").coalesce(1))
    name = packed.first()["block"]
    pairs = [{"a": 10 + k, "b": 10, "doc": k} for k in (1, 2, 3)]
    asked = spark.createDataFrame([(name, 0, name, pairs)], "block long, doc long, to long, pairs array<struct<a: bigint, b: bigint, doc: bigint>>")
    texts = blocks.visit(packed, shards, asked, send_texts, "block long, pairs array<struct<a: bigint, b: bigint, doc: bigint>>, text binary").cache()
    assert texts.count() == 1
    assert sorted(map(tuple, blocks.visit(packed, shards, texts, similar_pairs, "a long, b long").collect())) == [(11, 10), (12, 10)]


def test_frequent_shingles_come_last_in_any_corpus():
    for usual in (0, 50, 5000, 500_000):
        counts = np.random.default_rng(1).poisson(usual, 1 << 12)
        counts[7] = usual + 20 * int(usual**0.5) + 50
        levels = levels_of(counts)
        assert levels[7] > 0 and (levels > 0).sum() == 1


def removed_bytes(rows, length=50):
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, t in texts:
        for k in range(len(t) - length + 1 if i is not None else 0):
            first[t[k : k + length]] = min(i, first.get(t[k : k + length], i))
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1 if i is not None else 0):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        yield i, len(t), sum(gone), bytes(b for b, g in zip(t, gone, strict=True) if not g)


def test_repeated_bytes_equal_all_strings(docs, rows):
    found = find_repeats(docs).collect()
    got = Counter((r["doc_id"], r["n_bytes"], sum(e - s for s, e in zip(r["starts"], r["ends"], strict=True)), bytes(r["kept"])) for r in found)
    assert got == Counter(removed_bytes(rows))
    assert any(n for _, _, n, _ in got)


def test_cut_texts_keep_their_rows(docs, rows):
    cut = cut_repeats(docs)
    assert cut.columns == docs.columns
    left = Counter((i, kept.decode("utf-8", "ignore")) for i, _, _, kept in removed_bytes(rows))
    assert Counter((r["doc_id"], r["text"] or "") for r in cut.collect()) == left


def test_benchmark_passages(spark, docs, rows):
    long = next(r[1] for r in rows if r[1] and len(r[1].split()) == 90).split()
    items = [(1, " ".join(long[10:40]).upper()), (2, "One, TWO"), (3, None), (4, ""), (2, "One, TWO"), (5, "not in any document at all")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        w = word.findall(lower(text))
        for i in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(name))
    expected = Counter()
    for i, text, *_ in rows:
        w, hit, who = word.findall(lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    who |= windows[tuple(w[k : k + n])]
        expected[i, len(w), len(hit), tuple(sorted(who))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_overlaps(docs, benchmark).select("doc_id", "overlap.*").collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found) == expected
    clean = sum(n for (_, words, hit, _), n in expected.items() if not hit or 20 * hit < words)
    assert drop_contaminated(docs, benchmark).count() == clean < len(rows)
    assert find_overlaps(cut_passages(docs, benchmark), benchmark).where("overlap.n_hit > 0").count() == 0
    assert find_overlaps(docs, benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0


def test_benchmark_in_parts_gives_the_same(spark, docs, rows, monkeypatch):
    items = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows[:12])], "item_id long, text string")
    whole = sorted(map(str, find_overlaps(docs, items).select("doc_id", "overlap").collect()))
    monkeypatch.setattr("dimsync.llm.decontaminate.MAX_PART_BYTES", 2000)
    assert sorted(map(str, find_overlaps(docs, items).select("doc_id", "overlap").collect())) == whole


def test_empty_tables(docs):
    none = docs.limit(0)
    assert find_near_duplicates(none).count() == find_repeats(none).count() == 0


def test_items_without_an_id_are_found(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "something else")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("named", "not in any document")], "item_id string, text string")
    found = {r["doc_id"]: r["overlap"] for r in find_overlaps(docs, items).collect()}
    assert (found[1]["n_hit"], found[1]["items"], found[2]["n_hit"]) == (20, [], 0)
    assert [r["doc_id"] for r in drop_contaminated(docs, items).collect()] == [2]


def test_triggers_are_spread_over_all_keys():
    """Shards hold ranges of keys, so a range with most of the triggers would fill one task."""
    data = np.random.default_rng(1).integers(97, 123, 200_000, dtype=np.uint8)
    block = blocks.Block(0, [1], np.zeros(1, bool), data, np.array([0, len(data)]))
    keys, _ = trigger_question(block)
    counts = np.bincount((keys >> np.uint64(61)).astype(int), minlength=8)
    assert counts.max() < 1.2 * counts.mean()
