"""Small documents, made up for the tests, with the odd rows that real ones have."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, block long"


def made_up_rows() -> list[tuple]:
    r = random.Random(5)
    word = lambda: "".join(r.choice(["the", "on", "é", "Ra", "x1", "tion"]) for _ in range(r.randint(1, 3)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(120), prose(30)
    texts = [prose(r.choice([3, 60, 90])) for _ in range(25)]
    texts += [base, base, base.upper(), base + " more", base.replace("the", "The", 3), base[:300] + passage, passage + "\n" + prose(70), prose(40) + passage]
    texts += [None, "", "  \n\t ", "one two", "ONE two", "a b c d e", "same line\n" * 40, "!! ## " * 60, " " * 3000 + "x", prose(9000), "\x00\x1c é　漢字 " * 20]
    rows = [(i, t, r.choice(["en", "de", None]), 1.5, 7) for i, t in enumerate(texts)]
    return [*rows, rows[3], (4, "another text under the same id", "en", None, None), (None, base, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
