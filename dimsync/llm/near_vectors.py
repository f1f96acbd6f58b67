"""Near-duplicate vectors, found by searching graphs of near neighbours.

Vectors are linked if they have the same label and a cosine of at least ``MIN_COSINE``. Equal
vectors are one class, compared once. The classes of a label are divided among cells:

* A label of more than ``CELL_ROWS`` classes has regions around centres taken from it by hash.
  A class is indexed in the region of its nearest centre. It is looked up there, in the next
  nearest regions, and in all whose centre is itself nearly in reach, so a dense group that
  spans regions is compared in full.
* A region with too many classes, or too many lookups, is split into cells by hash. Each lookup
  goes to all of its region's classes, and no task holds more than some ``CELL_ROWS`` of either.

In a cell (``Graph``), overlapping clusters each link their vectors to near ones in different
directions (robust pruning), and the union of these lists is one flat graph. A lookup walks
greedily from the medoids of the nearest clusters, then expands over all that is in range, also
from its own place in the graph. Some lookups are audited against all vectors of the cell; if
they missed links, all are made with a wider range. Found pairs are verified in double precision,
so no false link is made.

Vectors that are null, zero, or have a null or non-finite component link with nothing, nor do
those without a label or of another length. Repeated ids are vectors of their own; null ids
never name a component, unless all of its ids are null. Extra columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small, written_once
from .components import components

MIN_COSINE = 0.93

#: Classes that a cell indexes, and that it looks up, on average.
CELL_ROWS = 10_000
#: Most numbers in all centres together, which every task gets (4 bytes each).
CENTRE_VALUES = 4_000_000
#: Regions in which a class is looked up at least, and the cosine to a centre from which it always is.
REGIONS, CENTRE_COSINE = 4, 0.75

CLUSTER_ROWS = 400
CANDIDATES, DEGREE, STRETCH = 48, 16, 1.2
MIN_RECALL, AUDITED = 0.99, 64
_LOOKUPS = 256


def vector_keys(vectors: pa.Array, labels: pa.Array) -> pa.Array:
    """A key for each vector that can have links, equal for equal vectors of one label."""
    values = pc.fill_null(vectors.values.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False) + 0.0
    unusable = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    used = np.concatenate([[0], np.cumsum(values != 0)])
    ends = vectors.offsets.to_numpy()
    found = []
    for i, label in enumerate(labels.to_pylist()):
        a, b = ends[i], ends[i + 1]
        usable = label is not None and vectors[i].is_valid and unusable[a] == unusable[b] and used[a] < used[b]
        found.append(hashlib.blake2b(values[a:b].tobytes() + f" {label}".encode(), digest_size=16).digest() if usable else None)
    return pa.array(found, pa.binary())


def unit_vectors(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


class Graph:
    """A flat graph of near neighbours over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.vectors = vectors.astype(np.float32)
        edges, medoids = [np.zeros((0, 2), np.int64)], []
        for members in self._clusters():
            near = self.vectors[members] @ self.vectors[members].T
            medoids.append(members[near.sum(axis=1).argmax()])
            edges.append(members[_pruned(near)])
        self.medoids = np.unique(medoids).astype(np.int64)
        both = np.concatenate(edges)
        both = np.unique(np.concatenate([both, both[:, ::-1]]) @ np.array([len(vectors), 1]))
        self.others = both % len(vectors)
        self.first = np.searchsorted(both, np.arange(len(vectors) + 1) * len(vectors))

    def _clusters(self) -> Iterator[np.ndarray]:
        """Rows of each cluster; every vector is in the two whose centres are nearest."""
        n = len(self.vectors)
        random = np.random.default_rng(n)
        k = -(-n // CLUSTER_ROWS)
        if k == 1:
            yield np.arange(n)
            return
        centres = self.vectors[random.choice(n, k, replace=False)]
        for _ in range(2):
            nearest = np.argmax(self.vectors @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, self.vectors)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        two = np.argpartition(-(self.vectors @ centres.T), 1, axis=1)[:, :2]
        for c in range(k):
            members = np.flatnonzero((two == c).any(axis=1))
            # A dense group may lie around one centre: deal it out twice, so that the parts overlap.
            parts = -(-len(members) // (6 * CLUSTER_ROWS))
            for _ in range(min(parts, 2)):
                yield from np.array_split(random.permutation(members), parts)

    def neighbours(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of all nodes, and for each the place of its node."""
        counts = self.first[nodes + 1] - self.first[nodes]
        place = np.repeat(np.arange(len(nodes)), counts)
        within = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.others[self.first[nodes][place] + within], place

    def search(self, queries: np.ndarray, own: np.ndarray, min_cosine: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place and a node with at least that cosine. A greater ``width``
        starts from more medoids and expands farther beyond the range. ``own`` has the node of
        each query that is in the graph, or -1; the range is expanded from there as well."""
        asked = queries.astype(np.float32)
        starts = min(2 * width, len(self.medoids))
        entry = np.argpartition(-(asked @ self.vectors[self.medoids].T), starts - 1, axis=1)[:, :starts]
        who, node = np.repeat(np.arange(len(queries)), starts), self.medoids[entry.reshape(-1)]
        cosine = _products(asked, who, self.vectors, node)
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        walking = np.arange(len(who))
        while len(walking):
            other, place = self.neighbours(node[walking])
            near = _products(asked, who[walking][place], self.vectors, other)
            order = np.lexsort((near, place))
            last = order[np.flatnonzero(np.append(place[order][1:] != place[order][:-1], True))] if len(order) else order
            better = last[near[last] > cosine[walking[place[last]]] + 1e-7]
            walking = walking[place[better]]
            node[walking], cosine[walking] = other[better], near[better]
        seen[who, node] = True
        seen[np.flatnonzero(own >= 0), own[own >= 0]] = True
        who, node = np.nonzero(seen)
        reach = min_cosine - 0.1 * width
        found = []
        while len(who):
            cosine = _products(asked, who, self.vectors, node)
            close = cosine >= min_cosine - 1e-3
            found.append((who[close], node[close]))
            # The ends of the walks are expanded in any case, all others if they are near enough.
            more = cosine >= reach if len(found) > 1 else np.ones(len(who), bool)
            other, place = self.neighbours(node[more])
            who = who[more][place]
            new = ~seen[who, other]
            keys = np.unique(who[new] * len(self.vectors) + other[new])
            who, node = np.divmod(keys, len(self.vectors))
            seen[who, node] = True
        who, node = (np.concatenate(x) for x in zip(*found, strict=True))
        true = _products(queries, who, self.exact, node) >= min_cosine
        return who[true], node[true]


def _products(a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
    """The scalar products of chosen rows, some at a time."""
    parts = [np.einsum("ij,ij->i", a[rows_a[i : i + 50_000]], b[rows_b[i : i + 50_000]]) for i in range(0, len(rows_a), 50_000)]
    return np.concatenate(parts) if parts else np.zeros(0, a.dtype)


def _pruned(near: np.ndarray) -> np.ndarray:
    """Edges within a cluster, given its cosines: of each vector's nearest others those that no
    chosen one is much nearer to."""
    n = len(near)
    if n < 2:
        return np.zeros((0, 2), np.int64)
    far = 2 - 2 * near
    np.fill_diagonal(far, np.inf)
    rows = np.arange(n)[:, None]
    some = np.argpartition(far, min(CANDIDATES, n - 1) - 1, axis=1)[:, :CANDIDATES]
    some = some[rows, np.argsort(far[rows, some], axis=1)][:, : n - 1]
    own = far[rows, some]
    open_, edges = np.ones(some.shape, bool), []
    for _ in range(DEGREE):
        left = np.flatnonzero(open_.any(axis=1))
        if not len(left):
            break
        chosen = some[left, open_[left].argmax(axis=1)]
        edges.append(np.stack([left, chosen], axis=1))
        open_[left] &= (STRETCH**2 * far[chosen[:, None], some[left]] > own[left]) & (some[left] != chosen[:, None])
    return np.concatenate(edges)


def merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each row's smallest known companion) after linking rows ``a`` with rows ``b``."""
    while True:
        one, other = group[a], group[b]
        apart = one != other
        if not apart.any():
            return group
        a, b, low, high = a[apart], b[apart], np.minimum(one, other)[apart], np.maximum(one, other)[apart]
        leads = np.arange(len(group))
        np.minimum.at(leads, high, low)
        while (leads[leads] != leads).any():
            leads = leads[leads]
        group = leads[group]


def link_cell(vectors: np.ndarray, weights: np.ndarray, members: np.ndarray, asked: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector that is ``asked`` the weight of the ``members`` linked with it, other than
    itself, and for every vector one of its companions."""
    graph = Graph(vectors[members])
    own = np.full(len(vectors), -1)
    own[members] = np.arange(len(members))
    sample = asked[:: max(1, len(asked) // AUDITED)]
    true = sum(int((vectors[q] @ graph.exact.T >= min_cosine).sum()) for q in np.array_split(sample, 4))
    width = 1
    while len(graph.search(vectors[sample], own[sample], min_cosine, width)[0]) < MIN_RECALL * true and width < 32:
        width *= 2
    total, group = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for i in range(0, len(asked), _LOOKUPS):
        some = asked[i : i + _LOOKUPS]
        who, node = graph.search(vectors[some], own[some], min_cosine, width)
        one, other = some[who], members[node]
        apart = one != other
        np.add.at(total, one[apart], weights[other[apart]])
        group = merged(group, one[apart], other[apart])
    return total, group


def _in_regions(classes: DataFrame) -> DataFrame:
    """``classes`` with the region ``home`` of each and all regions that it is ``near``."""
    spark = classes.sparkSession
    sizes = classes.groupBy("space").agg(F.count("*").alias("n"))
    large = classes.join(broadcast_if_small(sizes.where(F.col("n") > CELL_ROWS)), "space")
    values, = large.agg(F.sum(F.size("vector").cast("double"))).first()
    share = min(1 / CELL_ROWS, CENTRE_VALUES / values) if values else 0
    picked = large.where(F.abs(F.xxhash64("class")) < share * 2.0**63).select("space", "vector").toArrow()
    centres = {}
    for space in picked["space"].unique().to_pylist():
        centres[space] = unit_vectors(picked.filter(pc.equal(picked["space"], space))["vector"]).astype(np.float32)
    shared = spark.sparkContext.broadcast(centres)

    def regions(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        out: list[list[int]] = [[0]] * len(spaces)
        for space in spaces.unique().to_pylist():
            if space in shared.value:
                rows = np.flatnonzero(pc.equal(spaces, space).to_numpy(zero_copy_only=False))
                near = unit_vectors(vectors.take(pa.array(rows))).astype(np.float32) @ shared.value[space].T
                order = np.argsort(-near, axis=1)
                reached = np.maximum((near >= CENTRE_COSINE).sum(axis=1), REGIONS)
                for row, best, n in zip(rows.tolist(), order, reached.tolist(), strict=True):
                    out[row] = best[:n].tolist()
        return pa.array(out, pa.list_(pa.int32()))

    return classes.withColumn("near", F.arrow_udf(regions, "array<int>")("space", "vector"))


def _in_cells(classes: DataFrame) -> DataFrame:
    """One row for each class and cell in which it is indexed (``member``) or looked up (``asked``)."""
    at = classes.select("*", F.explode("near").alias("region")).withColumn("member", F.col("region") == F.col("near")[0]).drop("near")
    parts = lambda n: F.ceil(n / CELL_ROWS).cast("int")
    sizes = at.groupBy("space", "region").agg(F.greatest(parts(F.count_if("member")), F.lit(1)).alias("blocks"), parts(F.count("*")).alias("turns"))
    at = at.join(broadcast_if_small(sizes), ["space", "region"])
    own = F.struct(F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block"), F.pmod(F.xxhash64("class", F.lit(1)), "turns").cast("int").alias("turn"))
    at = at.withColumn("own", own)
    cell = lambda block, turn: F.struct(block.alias("block"), turn.alias("turn"))
    lookups = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: cell(b, F.col("own.turn")))
    copies = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda t: cell(F.col("own.block"), t))
    cells = F.when(F.col("member"), F.array_union(lookups, copies)).otherwise(lookups)
    return at.withColumn("cell", F.explode(cells)).select(
        "space", "region", "cell.*", "class", "vector", "n",
        (F.col("member") & (F.col("cell.block") == F.col("own.block"))).alias("member"),
        (F.col("cell.turn") == F.col("own.turn")).alias("asked"),
    )


def link_classes(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``class``, the number of vectors ``linked`` with it, and one ``companion``, from every cell."""

    def link(cell: pa.Table) -> pa.Table:
        member, asked = (np.flatnonzero(cell[c].to_numpy()) for c in ("member", "asked"))
        if not len(member) or not len(asked):
            return pa.table({"class": pa.array([], pa.binary()), "linked": pa.array([], pa.int64()), "companion": pa.array([], pa.binary())})
        total, group = link_cell(unit_vectors(cell["vector"]), cell["n"].to_numpy(), member, asked, min_cosine)
        return pa.table({"class": cell["class"], "linked": total, "companion": cell["class"].take(pa.array(group))})

    return _in_cells(_in_regions(classes)).groupBy("space", "region", "block", "turn").applyInArrow(link, "class binary, linked long, companion binary")


def find_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (vectors linked with it), ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own) of every row of
    ``vec_id``, ``embedding``, ``label``."""
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    rows = rows.withColumn("class", F.arrow_udf(vector_keys, "binary")("vector", "label"))
    space = F.concat_ws(" ", "label", F.size("vector"))
    classes = written_once(
        rows.where("class is not null").groupBy("class").agg(
            F.first(space).alias("space"), F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("first_id")),
        "vector-classes")
    links = written_once(link_classes(classes, min_cosine), "vector-links")
    parts = components(links.where("class <> companion").select(F.col("class").alias("a"), F.col("companion").alias("b")))
    known = (
        classes.select("class", "n", "first_id")
        .join(links.groupBy("class").agg(F.sum("linked").alias("linked")), "class")
        .join(parts.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    named = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(named, "component").select("class", (F.col("linked") + F.col("n") - 1).alias("n_links"), "component_id")
    alone = F.col("class").isNull()
    found = rows.select("vec_id", "class").join(known, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its component."""
    return find_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
