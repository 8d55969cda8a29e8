"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a small codebook.

The codebooks are fitted by Lloyd's rounds on two trees. One stands over the parts of a block of vectors, one
over the entries of their codebook; every node knows the box around its points. Both are walked down together.
A pair of nodes is dropped when all its entries are farther from all its parts than some other entry is. If one
entry is left for a node, all its parts go there at once, by the sums that the node holds. Leaves with several
possible entries are settled by exact distances. Everything is in whole numbers, so the result does not depend on
how Spark deals the vectors out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.lineage import stored

#: Vectors that share trees, and parts in a leaf.
BLOCK_VECTORS, LEAF = 8192, 8


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Leaves of a balanced tree over each set of ``points`` (sets, points, components): sets, leaves, places.

    Every node is halved at the median of its widest component. Places that are left over hold -1.
    """
    sets, n, width = points.shape
    depth = max(0, int(np.ceil(np.log2(n / leaf))))
    size = -(-n // (1 << depth)) << depth
    order = np.broadcast_to(np.minimum(np.arange(size), n - 1), (sets, size)).copy()
    spare = np.broadcast_to(np.arange(size) >= n, (sets, size)).copy()
    for level in range(depth):
        nodes = order.reshape(sets, 1 << level, -1)
        values = np.take_along_axis(points[:, None], nodes[..., None], axis=2)
        widest = (values.max(axis=2) - values.min(axis=2)).argmax(axis=2)
        by = np.take_along_axis(values, widest[:, :, None, None], axis=3)[..., 0].argsort(axis=2, kind="stable")
        order = np.take_along_axis(nodes, by, axis=2).reshape(sets, size)
        spare = np.take_along_axis(spare.reshape(nodes.shape), by, axis=2).reshape(sets, size)
    return np.where(spare, -1, order).reshape(sets, 1 << depth, -1)


class Tree:
    """Boxes, sums and counts of all nodes of the trees over several sets of points; level 0 holds the roots."""

    def __init__(self, points: np.ndarray, order: np.ndarray):
        sets, leaves, _ = order.shape
        self.order, real = order, (order >= 0)[..., None]
        # A place left over repeats the last point, which changes no box of a tree that holds it somewhere else.
        self.points = np.take_along_axis(points[:, None], order[..., None] % points.shape[1], axis=2)
        big = np.iinfo(np.int64).max // 4
        low, high = np.where(real, self.points, big).min(axis=2), np.where(real, self.points, -big).max(axis=2)
        total, count = np.where(real, self.points, 0).sum(axis=2), real.sum(axis=2)[..., 0]
        self.levels = [(low, high, total, count)]
        while leaves > 1:
            leaves //= 2
            low, high, total, count = (x.reshape(sets, leaves, 2, *x.shape[2:]) for x in self.levels[0])
            self.levels.insert(0, (low.min(axis=2), high.max(axis=2), total.sum(axis=2), count.sum(axis=2)))


def farther(low: np.ndarray, high: np.ndarray, entries: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Whether an entry is farther than ``best`` from every point of a box: the difference of both distances is linear."""
    slope = 2 * (entries - best)
    return (np.maximum(slope * low, slope * high) + best * best - entries * entries).sum(axis=1) < 0


def nearest_entries(tree: Tree, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, in the order of the tree's leaves, and the sums and counts of each entry's parts.

    Ties go to the entry with the lower number. ``codebooks`` holds sets, entries and components.
    """
    sets, n_entries, width = codebooks.shape
    entries = Tree(codebooks, tree_order(codebooks, 1))
    chosen = np.zeros(tree.order.shape, np.int64)
    sums, counts = np.zeros_like(codebooks), np.zeros((sets, n_entries), np.int64)
    part, node, other = np.arange(sets), np.zeros(sets, np.int64), np.zeros(sets, np.int64)
    level = depth = 0
    while True:
        low, high, total, count = tree.levels[level]
        entry_low, entry_high, _, entry_count = entries.levels[depth]
        # No pair goes on without a real point and a real entry.
        some = (count[part, node] > 0) & (entry_count[part, other] > 0)
        part, node, other = part[some], node[some], other[some]
        box_low, box_high, from_low, from_high = low[part, node], high[part, node], entry_low[part, other], entry_high[part, other]
        gap = np.maximum(0, np.maximum(box_low - from_high, from_low - box_high))
        reach = np.maximum(np.abs(box_high - from_low), np.abs(from_high - box_low))
        least, most = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        # Pairs of one node lie together; compare each with the pair whose farthest distance is the smallest.
        place = part * low.shape[1] + node
        order = np.lexsort((other, most, place))
        part, node, other, place, least, most = (x[order] for x in (part, node, other, place, least, most))
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(place))))
        keep = least <= most[first][group]
        single = depth == len(entries.levels) - 1
        if single:
            values = entries.points[part, other, 0]
            keep &= ~farther(low[part, node], high[part, node], values, values[first][group])
            alone = np.bincount(group[keep], minlength=len(first)) == 1
            done = keep & alone[group]
            entry, at = entries.order[part[done], other[done], 0], (part[done], node[done])
            np.add.at(sums, (at[0], entry), total[at])
            np.add.at(counts, (at[0], entry), count[at])
            chosen.reshape(sets, low.shape[1], -1)[at] = entry[:, None]
            keep &= ~done
        part, node, other = part[keep], node[keep], other[keep]
        at_leaf = level == len(tree.levels) - 1
        if single and at_leaf:
            break
        if not at_leaf:
            level += 1
            part, other, node = np.repeat(part, 2), np.repeat(other, 2), (2 * node[:, None] + [0, 1]).ravel()
        if not single:
            depth += 1
            part, node, other = np.repeat(part, 2), np.repeat(node, 2), (2 * other[:, None] + [0, 1]).ravel()
    if len(part):
        # The uncertain leaves: distances of all their parts to the entries that are left, lower numbers first.
        entry, leaf = entries.order[part, other, 0], part * tree.order.shape[1] + node
        order = np.lexsort((entry, leaf))
        part, node, entry, leaf = part[order], node[order], entry[order], leaf[order]
        first = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
        away = tree.points[part, node] - codebooks[part, entry][:, None]
        ranked = (away * away).sum(axis=2) * n_entries + entry[:, None]
        entry, part, node = np.minimum.reduceat(ranked, first) % n_entries, part[first], node[first]
        chosen[part, node] = entry
        real = tree.order[part, node] >= 0
        at = (np.broadcast_to(part[:, None], real.shape)[real], entry[real])
        np.add.at(sums, at, tree.points[part, node][real])
        np.add.at(counts, at, 1)
    return chosen, sums, counts


def plant_trees(vectors: DataFrame, parts: int, components: int, carried: Sequence[str]) -> DataFrame:
    """Blocks of vectors with the order of the leaves of their trees, stored once for all rounds."""
    rows = vectors.filter(F.size("vector") == components).select("vec_id", F.struct(F.lit(0).alias("_"), *carried).alias("row"), "vector")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK_VECTORS) for b in batches for i in range(0, len(b), BLOCK_VECTORS)):
            flat = batch.column(2).flatten()
            points = flat.to_numpy().reshape(len(batch), parts, -1).swapaxes(0, 1)
            order = tree_order(points, LEAF).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in
                 (batch.column(0), batch.column(1), flat, pa.array(order, pa.int32()))], ["vec_id", "row", "vector", "order"])

    kind = rows.schema["row"].dataType.simpleString()
    return stored(rows.mapInArrow(build, f"vec_id array<long>, row array<{kind}>, vector array<long>, `order` array<int>"), "vector-trees")


def read_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Tree]]:
    """Each stored block with its points (parts, vectors, components) and its tree."""
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        n = len(block.column("vec_id").flatten())
        points = block.column("vector").flatten().to_numpy().reshape(n, parts, -1).swapaxes(0, 1)
        leaves = 1 << max(0, int(np.ceil(np.log2(n / LEAF))))
        yield block, points, Tree(points, block.column("order").flatten().to_numpy().reshape(parts, leaves, -1))


def improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for _, _, tree in read_blocks(batches, parts):
            _, more, n = nearest_entries(tree, codebooks)
            sums += more
            counts += n
        cells = np.concatenate([sums, counts[..., None]], axis=2).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(cells)), pa.array(cells[cells != 0])], ["cell", "total"])

    # One number for each component of each entry, however many vectors there are.
    found = blocks.select("vec_id", "vector", "order").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    cells = np.zeros((parts, entries, width + 1), np.int64)
    for cell, total in found:
        cells.flat[cell] = total
    counts = cells[..., width:]
    return np.where(counts > 0, cells[..., :width] // np.maximum(counts, 1), codebooks)


def compress(vectors: DataFrame, parts: int, entries: int, rounds: int, carried: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (parts, entries, components).

    ``vectors`` holds ``vec_id`` and ``vector`` (array of long, components below 2 to the power 29). The codebooks
    start as the parts of the vectors with the smallest ids and are improved ``rounds`` times. Returns ``vec_id``, the
    columns named in ``carried``, ``code`` (array of int, one entry number a part) and ``error`` (squared distance to
    the entries). Null and empty vectors, and those that differ in length from the first, take no part. Repeated rows
    and ids count as vectors of their own. Fewer vectors than ``entries`` give fewer entries; without any, the result is
    empty. Other columns are ignored.
    """
    usable = vectors.filter(F.size("vector") > 0)
    start = [r.vector for r in usable.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    components = len(start[0]) if start else parts
    if components % parts:
        raise ValueError(f"vectors of {components} components cannot be cut into {parts} equal parts")
    start = [v for v in start if len(v) == components]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1 if start else 1).swapaxes(0, 1)
    blocks = plant_trees(usable, parts, components, carried)
    for _ in range(rounds if start else 0):
        codebooks = improved(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, points, tree in read_blocks(batches, parts):
            chosen, _, _ = nearest_entries(tree, codebooks)
            codes = np.zeros(points.shape[:2], np.int64)
            real = tree.order >= 0
            codes[np.nonzero(real)[0], tree.order[real]] = chosen[real]
            away = points - np.take_along_axis(codebooks, codes[..., None], axis=1)
            flat = pa.array(codes.T.ravel(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id").flatten(), block.column("row").flatten(),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, parts), pa.int32()), flat),
                 pa.array((away * away).sum(axis=(0, 2)))], ["vec_id", "row", "code", "error"])

    kind = blocks.schema["row"].dataType.elementType.simpleString()
    codes = blocks.mapInArrow(encode, f"vec_id long, row {kind}, code array<int>, error long")
    return codes.select("vec_id", *(F.col("row")[name].alias(name) for name in carried), "code", "error"), codebooks
