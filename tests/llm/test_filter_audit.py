"""The audit of filters, against running them in every order."""

import re
from itertools import permutations

from dimsync.llm.filter_audit import FILTERS, STEPS, audit_filters, plain_changes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(row, rows):
    words = WORD.findall(row[1] or "")
    text = row[1] or ""
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text),
             any((o[1] or "") == text and o[0] < row[0] for o in rows))
    return {name for name, failed in zip(FILTERS, tests, strict=True) if failed}


def expected(rows, good, toxic):
    failed = {row[0]: failures(row, rows) for row in rows}
    out = {}
    for part in {row[2] or "" for row in rows}:
        members = [row[0] for row in rows if (row[2] or "") == part]
        shapley = dict.fromkeys(FILTERS, 0)
        for order in map("".join, permutations(FILTERS)):
            left = members
            for step, name in enumerate(order, 1):
                lost = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(lost)
                out[part, order, step] = [len(left), len(lost), sum(name in failed[i] for i in members) - len(lost),
                                          sum(failed[i] == {name} for i in members), len(good & set(lost)), len(toxic & set(lost))]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in out.items()}


def test_steps_equal_filters_in_every_order(spark, rows):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [r[1] for r in rows] + [long, long, long.upper(), long + " 5%", "a b " * 150, "A|b " * 150, long + "　x"] * 2
    docs = [(i * 7 % 101, t, (None, "", "en", "de")[i % 4], "x") for i, t in enumerate(texts)]
    labels = [(i, i % 3 % 2, None if i % 5 else 1) for i in range(90)] + [(1, None, 0), (None, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string").repartition(3),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == [f.split()[0] for f in STEPS.split(", ")]
    ids = {d[0] for d in docs}
    assert len(ids) == len(docs)
    want = expected(docs, {i for i, q, _ in labels if q == 1} & ids, {i for i, _, t in labels if t == 1} & ids)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want


def test_repeated_and_missing_ids(spark):
    docs = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (2, None, "en"), (3, "", "en")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in found] == [(2, 3)]
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"), labels).collect() == []


def test_swaps_lead_through_all_orders():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in plain_changes(n):
            order[place : place + 2] = reversed(order[place : place + 2])
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n))))
