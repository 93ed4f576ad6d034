"""Connected components of a graph given by its edges, and streaming over sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """id and component (the smallest id in it) of every vertex of ``edges`` (a, b: long).

    Each round takes the smallest label among a vertex's neighbours, then the label of
    that label, so chains shrink by half or more.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels.id == near.a).select("id", "component", F.least("component", "near").alias("new"))
        parents = labels.select(F.col("id").alias("new"), F.col("component").alias("parent"))
        moved = materialize(moved.join(parents, "new").select(
            "id", F.least("new", "parent").alias("component"), (F.least("new", "parent") != F.col("component")).alias("changed")), "labels")
        labels = moved.select("id", "component")
        if moved.where("changed").isEmpty():
            return labels


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column, cut so that no group is split, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(0)[-1] != batch.column(0)[0]):
            yield from _bounded([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    yield from _bounded(held)


def _bounded(batches: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    table = pa.Table.from_batches([b for b in batches if b.num_rows]) if any(b.num_rows for b in batches) else None
    if table is not None:
        keys = table.column(0).to_numpy()
        yield table.combine_chunks(), np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])


class Links:
    """Union-find over positions."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.parent[j] = i

    def stars(self, ids: list[int]) -> list[tuple[int, int]]:
        """Each joined member with the smallest of ``ids`` in its component, so that other tasks find the same links."""
        roots, smallest = [self.root(i) for i in range(len(ids))], {}
        for root, member in zip(roots, ids, strict=True):
            smallest[root] = min(member, smallest.get(root, member))
        return [(member, smallest[root]) for root, member in zip(roots, ids, strict=True) if member != smallest[root]]
