"""Hard negatives: rows that are nearly as close to an anchor as its positives, but labelled otherwise.

A tree of split points divides the rows, each going to the nearest of a node's points.  Every node
stores how near and how far the rows of each child lie from each of its points.  A search keeps, at
every node, the children whose ranges can hold a row at a wanted distance, and compares the anchor
with all rows of the leaves that remain.

Inner products become distances by giving every row one more component, which makes all rows equally
long: the larger the product with an anchor, the smaller the distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch
from qualis.session import cut_lineage

SAMPLE_ROWS = 8192
LEAF_ROWS = 4096
FANOUT = 8
ANCHORS_AT_ONCE = 2048
SCORES_AT_ONCE = 1 << 22
# Relative room for rounding in distances; what they let pass is compared exactly.
SLACK = 1e-9
EXACT = 2.0 ** 53


@dataclass
class Node:
    """Split points with their children (a node, or the number of a leaf), and for each point i and
    child j the least and greatest distance from the point to the child's rows."""

    number: int
    points: np.ndarray
    children: list[Node | int]
    low: np.ndarray
    high: np.ndarray


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """Rows with one more component, which gives all the same ``length``."""
    rest = np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _far_apart(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows chosen one by one, each as far as possible from those before it."""
    chosen = [0]
    nearest = _distances(rows, rows[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def grow(sample: np.ndarray, rows: float, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> tuple[Node | int, int, int]:
    """A tree for ``rows`` rows that are spread like ``sample``; also its numbers of nodes and leaves."""
    counts = [0, 0]

    def part(some: np.ndarray) -> Node | int:
        points = _far_apart(some, fanout) if len(some) * rows / len(sample) > leaf_rows and len(some) > fanout else some[:1]
        if len(points) < 2:
            counts[1] += 1
            return counts[1] - 1
        number, counts[0] = counts[0], counts[0] + 1
        nearest = _distances(some, points).argmin(axis=1)
        shape = (len(points), len(points))
        return Node(number, points, [part(some[nearest == i]) for i in range(len(points))],
                    np.full(shape, np.inf), np.full(shape, -np.inf))
    return part(sample), *counts


def nodes(tree: Node | int) -> Iterator[Node]:
    if isinstance(tree, Node):
        yield tree
        for child in tree.children:
            yield from nodes(child)


def leaves(tree: Node | int, rows: np.ndarray, visit: Callable = lambda node, child, distances: None) -> np.ndarray:
    """The leaf of each row; ``visit`` sees the distances of a child's rows to all points of its node."""
    out = np.zeros(len(rows), np.int64)

    def descend(at: Node | int, chosen: np.ndarray) -> None:
        if not isinstance(at, Node):
            out[chosen] = at
        elif len(chosen):
            distances = _distances(rows[chosen], at.points)
            nearest = distances.argmin(axis=1)
            for i, child in enumerate(at.children):
                if (mine := nearest == i).any():
                    visit(at, i, distances[mine])
                    descend(child, chosen[mine])
    descend(tree, np.arange(len(rows)))
    return out


def reachable(tree: Node | int, n_leaves: int, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which leaves can hold a row between the distances ``least`` and ``most`` of each query."""
    out = np.zeros((len(queries), n_leaves), bool)
    room = SLACK * (most + 1)

    def descend(at: Node | int, chosen: np.ndarray) -> None:
        if not isinstance(at, Node):
            out[chosen, at] = True
        elif len(chosen):
            d = _distances(queries[chosen], at.points)[:, :, None]
            nearest = np.maximum(d - at.high, at.low - d).max(axis=1)
            farthest = (d + at.high).min(axis=1)
            keep = (nearest <= (most + room)[chosen, None]) & (farthest >= (least - room)[chosen, None])
            for i, child in enumerate(at.children):
                descend(child, chosen[keep[:, i]])
    descend(tree, np.arange(len(queries)))
    return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors stored as bytes, one row each."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _packed(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """Vectors as the bytes of whole numbers, the floor of ``scale`` times each component."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            limits = lists.offsets.to_numpy()
            sizes, values = np.diff(limits), lists.values.to_numpy(zero_copy_only=False)[limits[0]:limits[-1]]
            out = np.zeros((batch.num_rows, width))
            out[np.repeat(np.arange(len(sizes)), sizes),
                np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(scale * values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([row.tobytes() for row in out], pa.binary()),
                                              pa.array((out ** 2).sum(axis=1))], ["id", "label", "vector", "square"])
    return vectors.mapInArrow(run, "id long, label long, vector binary, square double")


def _located(rows: DataFrame, tree: Node | int, length: float) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = leaves(tree, _lengthened(_matrix(batch.column(2)), length))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(leaf)], ["id", "label", "vector", "leaf"])
    return rows.select("id", "label", "vector").mapInArrow(run, "id long, label long, vector binary, leaf long")


def _measure(rows: DataFrame, tree: Node | int, length: float) -> None:
    """Set the tree's ranges from all rows; one number per node and pair of its points comes back."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}

        def visit(node: Node, child: int, distances: np.ndarray) -> None:
            low, high = found.get((node.number, child), (np.inf, -np.inf))
            found[node.number, child] = (np.minimum(low, distances.min(axis=0)), np.maximum(high, distances.max(axis=0)))
        for batch in batches:
            if batch.num_rows:
                leaves(tree, _lengthened(_matrix(batch.column(0)), length), visit)
        flat = [(n, c, i, x, y) for (n, c), (low, high) in found.items()
                for i, (x, y) in enumerate(zip(low.tolist(), high.tolist(), strict=True))]
        yield pa.RecordBatch.from_pylist([dict(zip(("node", "child", "point", "low", "high"), r, strict=True)) for r in flat],
                                         schema=pa.schema([("node", pa.int64()), ("child", pa.int64()), ("point", pa.int64()),
                                                           ("low", pa.float64()), ("high", pa.float64())]))
    by_number = {node.number: node for node in nodes(tree)}
    ranges = rows.select("vector").mapInArrow(run, "node long, child long, point long, low double, high double")
    for r in ranges.groupBy("node", "child", "point").agg(F.min("low"), F.max("high")).collect():
        by_number[r[0]].low[r[2], r[1]], by_number[r[0]].high[r[2], r[1]] = r[3], r[4]


def _routed(anchors: DataFrame, tree: Node | int, n_leaves: int, length: float) -> DataFrame:
    """Each anchor once per leaf that can hold rows whose product with it is from ``low`` to ``high``."""
    names = [f.name for f in anchors.schema]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(names.index("vector")))
            bound = lambda name: batch.column(names.index(name)).to_numpy()
            square = (vectors ** 2).sum(axis=1) + length ** 2
            distance = lambda product: np.sqrt(np.maximum(square - 2 * product, 0))
            queries = np.hstack([vectors, np.zeros((len(vectors), 1))])
            anchor, leaf = np.nonzero(reachable(tree, n_leaves, queries, distance(bound("high")), distance(bound("low"))))
            for start in range(0, len(anchor), ANCHORS_AT_ONCE):
                some = slice(start, start + ANCHORS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(anchor[some])).columns, pa.array(leaf[some])],
                                                 [*names, "leaf"])
    schema = ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes)
    return anchors.mapInArrow(run, schema + ", leaf long")


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``n`` greatest allowed scores of each row, the first of equal ones first."""
    left, found = np.where(allowed, scores, -np.inf), []
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        column = left.argmax(axis=1)
        some = left[rows, column] > -np.inf
        found.append(np.stack([rows[some], column[some]]))
        left[rows, column] = -np.inf
    return tuple(np.concatenate(found, axis=1))


def _compared(scratch: Scratch, routed: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Apply ``search(anchors, rows, scores)`` to every anchor and all rows of the leaves it was sent to.

    A leaf with more than ``LEAF_ROWS`` rows is cut into parts, and its anchors into tiles of about
    ``ANCHORS_AT_ONCE``, so neither side of a group grows with the table.  The anchors of a leaf are
    copied once for each of its parts, and the rows once for each tile.
    """
    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("parts"))
    tiles = routed.groupBy("leaf").agg(F.ceil(F.count("*") / ANCHORS_AT_ONCE).alias("tiles"))
    sizes = scratch.save(parts.join(tiles, "leaf"), "sizes")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    left = routed.join(sizes, "leaf").withColumn("tile", deal("tiles")).withColumn("part", each("parts"))
    right = rows.join(sizes, "leaf").withColumn("part", deal("parts")).withColumn("tile", each("tiles"))
    drop = ["parts", "tiles"]

    def run(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and others.num_rows:
            others = others.sort_by("id")
            columns = _matrix(others["vector"]).T
            step = max(1, SCORES_AT_ONCE // others.num_rows)
            for start in range(0, anchors.num_rows, step):
                some = anchors.slice(start, step)
                found.append(search(some, others, _matrix(some["vector"]) @ columns))
        return pa.concat_tables(found) if found else empty
    empty = search(*[pa.table({name: pa.array([], kind) for name, kind in (
        ("id", pa.int64()), ("label", pa.int64()), ("positives", pa.list_(pa.int64())),
        ("products", pa.list_(pa.int64())))})] * 2, np.zeros((0, 0)))
    key = ["leaf", "part", "tile"]
    return left.drop(*drop).groupBy(*key).cogroup(right.drop(*drop).groupBy(*key)).applyInArrow(run, schema)


def _positives(n: int):
    def search(anchors: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        a, b = _best(scores, (anchors["label"].to_numpy()[:, None] == labels)
                     & (anchors["id"].to_numpy()[:, None] != ids), n) if scores.size else ([], [])
        a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
        return pa.table({"id": anchors["id"].to_numpy()[a], "positive": ids[b], "score": scores[a, b].astype(np.int64)})
    return search


def _negatives(n: int, low: int, high: int):
    def search(anchors: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, labels, found = others["id"].to_numpy(), others["label"].to_numpy(), []
        positives, products = anchors["positives"].to_pylist(), anchors["products"].to_pylist()
        other = anchors["label"].to_numpy()[:, None] != labels
        for slot in range(max(map(len, positives), default=0)):
            has = np.array([len(p) > slot for p in positives])
            positive = np.array([p[slot] if len(p) > slot else 0 for p in positives], np.int64)
            product = np.array([p[slot] if len(p) > slot else 0 for p in products], np.int64)
            inside = (low * product[:, None] <= 100 * scores) & (100 * scores <= high * product[:, None])
            a, b = _best(scores, inside & other & has[:, None], n)
            found.append((anchors["id"].to_numpy()[a], positive[a], product[a], ids[b], scores[a, b].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("id", "positive", "positive_score", "negative", "negative_score"), columns, strict=True)))
    return search


def _first(found: DataFrame, keys: list[str], score: str, id: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest score of each key, numbered from 1; of equal ones the least id first."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: float = 256, id: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """Find rows of another label that score from ``low`` to ``high`` percent of a positive's score.

    ``anchors`` tells which rows to find negatives for.  Components become the floor of ``scale`` times
    their value, and a score is the inner product with the anchor, a whole number.  An anchor's positives
    are the ``positives`` other rows of its label with the highest scores, and each positive gets the
    ``negatives`` highest scoring rows in its window; of equal scores the least id comes first.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with a NULL, infinite or NaN component, take no part.  Of
    rows that share an id the one with the least label and vector counts.  A shorter vector is filled
    with zeros.  Vectors so long that scores would exceed 2**53 raise an error.  The tree is fitted on
    up to ``SAMPLE_ROWS`` rows, in the order of a hash of their ids; every row is indexed and the result
    is exact.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"), anchors.alias("anchor"))
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    with Scratch(spark, "hard-negatives") as scratch:
        rows = scratch.save(one, "rows")
        width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        packed = scratch.save(_packed(rows.select("id", "label", "vector"), width, float(scale)), "packed")
        total, square = packed.agg(F.count("*"), F.max("square")).first()
        if (square or 0) >= EXACT / 100:
            raise ValueError("the vectors are too long for exact scores")
        length = float(np.sqrt(square or 0))
        sample = packed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
        tree, _, n_leaves = grow(_lengthened(_matrix(sample), length), total) if total else (0, 0, 1)
        _measure(packed, tree, length)
        located = scratch.save(_located(packed, tree, length), "located")
        asked = scratch.save(located.join(rows.where("anchor").select("id"), "id"), "asked")

        # An anchor's own leaf gives a first bound; other leaves are searched only if they can beat it.
        schema = "id long, positive long, score long"
        home = scratch.save(_compared(scratch, asked, located, _positives(positives), schema), "home")
        bound = _first(home, ["id"], "score", "positive", positives).where(F.col("rank") == positives).select(
            "id", F.col("score").cast("double").alias("low"))
        wide = F.lit(length) ** 2
        away = asked.withColumnRenamed("leaf", "own").join(bound, "id", "left").withColumns(
            {"low": F.coalesce("low", -wide), "high": wide})
        away = scratch.save(_routed(away, tree, n_leaves, length).where("leaf <> own").drop("own", "low", "high"), "away")
        scratch.drop("sizes")
        beyond = scratch.save(_compared(scratch, away, located, _positives(positives), schema), "beyond")
        best = _first(home.union(beyond), ["id"], "score", "positive", positives)

        windows = best.groupBy("id").agg(
            F.collect_list("positive").alias("positives"), F.collect_list("score").alias("products"),
            F.min("score").alias("least"), F.max("score").alias("most")).where("most >= 0")
        near = asked.drop("leaf").join(windows, "id").withColumns({
            "low": F.greatest("least", F.lit(0)) * (low / 100) - 1, "high": F.col("most") * (high / 100) + 1}).drop("least", "most")
        near = scratch.save(_routed(near, tree, n_leaves, length).drop("low", "high"), "near")
        scratch.drop("sizes")
        found = _compared(scratch, near, located, _negatives(negatives, low, high),
                          "id long, positive long, positive_score long, negative long, negative_score long")
        return cut_lineage(_first(found, ["id", "positive"], "negative_score", "negative", negatives).select(
            F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
            F.col("negative").alias("negative_id"), "positive_score", "negative_score"))
