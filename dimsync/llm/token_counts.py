"""Token counts of documents that are edited, without encoding them again.

Each document keeps a tree over its text. The leaves are parts of some hundred characters,
cut where no token can reach across; every node has the characters and the tokens below it.
An edit encodes only the leaves that it touches, and a neighbour where the edit changed what
made a cut safe, and then updates the sums on the way to the root.

A tree is two arrays, the root at index 1 and the children of node i at 2i and 2i + 1; the
counts of the whole text are those of the root. A null or empty text has a tree without
characters. Edits replace the characters from ``start`` up to ``end`` by ``text``, one after
another, each in the text as the earlier ones left it. Positions beyond the text count as its
end, null positions as its start, a null text as none; a null edit does nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import Codec, parts_of

#: Characters of a leaf, if the text can be cut there.
LEAF_CHARS = 256

TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITED = f"struct<text: string, tree: {TREE}, n_encoded: bigint>"


class CountTree:
    def __init__(self, chars: list[int], tokens: list[int]):
        """A tree over leaves with these numbers of characters and tokens."""
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(chars)] = np.array([chars, tokens]).T.reshape(-1, 2)
        for node in range(self.size - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @classmethod
    def of(cls, text: str, codec: Codec) -> CountTree:
        leaves = list(parts_of(text, LEAF_CHARS))
        return cls([len(x) for x in leaves], [len(codec.encode(x)) for x in leaves])

    @classmethod
    def stored(cls, tree: dict) -> CountTree:
        self = cls.__new__(cls)
        self.sums = np.array([tree["chars"], tree["tokens"]], np.int64).T
        self.size = len(self.sums) // 2
        return self

    def to_dict(self) -> dict:
        return {"chars": self.sums[:, 0].tolist(), "tokens": self.sums[:, 1].tolist()}

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that has the character at ``place`` (or the last one with any), and where it begins."""
        node, begin = 1, 0
        place = min(place, int(self.sums[1, 0]) - 1)
        while node < self.size:
            node *= 2
            if place - begin >= self.sums[node, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.size, begin

    def edit(self, text: str, start: int, end: int, new: str, codec: Codec) -> tuple[str, int]:
        """The edited text, and how many characters were encoded for it."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, a = self.leaf_at(max(start, 0)) if text else (0, 0)
        last, b = self.leaf_at(max(end - 1, start)) if text else (0, 0)
        b += int(self.sums[self.size + last, 0])
        while True:
            part = text[a:start] + new + text[end:b]
            if a and not (part and _may_cut(text[a - 1], part[0])):
                first, a = self.leaf_at(a - 1)
            elif b < len(text) and not (part and _may_cut(part[-1], text[b])):
                last, begin = self.leaf_at(b)
                b = begin + int(self.sums[self.size + last, 0])
            else:
                break
        leaves = list(parts_of(part, LEAF_CHARS))
        counts = [(len(x), len(codec.encode(x))) for x in leaves]
        room = last - first + 1
        if len(leaves) <= room:
            self._replace(first, counts + [(0, 0)] * (room - len(leaves)))
        else:
            rest = self.sums[self.size :]
            kept = [*rest[:first].tolist(), *counts, *rest[last + 1 :].tolist()]
            kept = [x for x in kept if x[0]]
            self.__init__([x[0] for x in kept], [x[1] for x in kept])
        return text[:a] + part + text[b:], len(part)

    def _replace(self, first: int, leaves: list[tuple[int, int]]) -> None:
        low, high = self.size + first, self.size + first + len(leaves) - 1
        self.sums[low : high + 1] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low : high + 1] = self.sums[2 * low : 2 * high + 2].reshape(-1, 2, 2).sum(axis=1)


def _may_cut(before: str, after: str) -> bool:
    """Whether no token can reach from one character to the next."""
    return next(parts_of(before + after, 1)) == before


def count_tokens(docs: DataFrame, codec: Codec, into: str = "tree") -> DataFrame:
    """``docs`` with the tree of the column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
    build = F.arrow_udf(lambda texts: pa.array([CountTree.of(x or "", shared.value).to_dict() for x in texts.to_pylist()], kind), TREE)
    return docs.withColumn(into, build("text"))


def apply_edits(docs: DataFrame, codec: Codec, into: str = "edited") -> DataFrame:
    """``docs`` with the column ``edited``: the text after the array of ``edits``, its tree, and
    the characters that had to be encoded."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    tree_kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])

    def run(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        out = []
        for text, tree, changes in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist(), strict=True):
            text, tree, total = text or "", CountTree.stored(tree), 0
            for x in changes or ():
                if x is not None:
                    text, n = tree.edit(text, x["start"] or 0, x["end"] or 0, x["text"] or "", shared.value)
                    total += n
            out.append({"text": text, "tree": tree.to_dict(), "n_encoded": total})
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", tree_kind), ("n_encoded", pa.int64())]))

    return docs.withColumn(into, F.arrow_udf(run, EDITED)("text", "tree", "edits"))


def tokens_of(tree: str):
    """The number of tokens in a tree column."""
    return F.element_at(F.col(f"{tree}.tokens"), 2).cast("long")
