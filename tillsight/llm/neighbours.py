"""Nearest neighbours by multiprobe p-stable hashing.

Each of several tables cuts space into cells: a vector's cell is given by its
projections on random directions, in steps of a width.  A query visits its own
cell in every table and then those around it, in the order in which they are
likely to hold its neighbours: by the squared distances to the borders between.
The vectors of these cells are ranked by their exact distance.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

# Vectors of one cell that meet the queries in one task; larger cells are split.
BLOCK_ROWS = 4096
# Vectors that the cell width is fitted on.
SAMPLE_ROWS = 1000
# The width in units of the median distance to the k-th neighbour within the sample.
WIDTH = 1.4

_PAIRS = "query long, node long, score double"


class _Hashing:
    """Random projections of all tables and the order of steps to neighbouring cells."""

    def __init__(self, size: int, width: float, tables: int, functions: int, probes: int):
        rng = np.random.default_rng(3)
        self.width, self.tables, self.probes = width, tables, probes
        self.directions = rng.normal(size=(size, tables * functions))
        self.shift = rng.uniform(0, 1, tables * functions)
        self.odd = rng.integers(0, 1 << 62, (tables, functions)) * 2 + 1
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=functions)))

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions / self.width + self.shift).reshape(len(vectors), self.tables, -1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return (np.floor(self._places(vectors)).astype(np.int64) * self.odd).sum(axis=2) + np.arange(self.tables)

    def probed(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector the cells to visit, all tables in a row."""
        places = self._places(vectors)
        own = np.floor(places)
        rest = places - own
        # Squared distance to the border that each step crosses.
        costs = np.stack([np.zeros_like(rest), (1 - rest) ** 2, rest**2], axis=-1)
        total = sum(costs[:, :, k, self.steps[:, k]] for k in range(self.steps.shape[1]))
        likely = np.argsort(total, axis=2)[:, :, : self.probes]
        cells = ((own[:, :, None, :].astype(np.int64) + self.steps[likely]) * self.odd[None, :, None, :]).sum(axis=3)
        return (cells + np.arange(self.tables)[None, :, None]).reshape(len(vectors), -1)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _gauge(k: int):
    """The median distance to the k-th neighbour within a sample of vectors."""

    def run(rows: pa.Table) -> pa.Table:
        sample = _matrix(rows.column("vector"))
        squares = (sample**2).sum(axis=1)
        gaps = np.sqrt(np.maximum(squares[:, None] + squares - 2 * sample @ sample.T, 0))
        np.fill_diagonal(gaps, np.inf)
        near = np.sort(gaps, axis=1)[:, min(k, len(sample) - 1) - 1] if len(sample) > 1 else np.ones(1)
        return pa.table({"gap": [float(np.median(near))]})

    return run


def _with_cells(vectors: DataFrame, cells, many: int) -> DataFrame:
    """One row per vector and cell that the function gives it: ``node``, ``vector``, ``cell``."""

    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                found = cells(_matrix(part.column("vector")))
                ends = pa.array((np.arange(part.num_rows + 1) * many).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("vector"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=["node", "vector", "cells"])

    return vectors.select("node", "vector").mapInArrow(run, "node long, vector array<float>, cells array<long>").select("node", "vector", F.explode("cells").alias("cell"))


def _best(query: np.ndarray, node: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest vectors of each query, of equal distances those of the smaller keys; repeated pairs count once."""
    order = np.lexsort((node, score, query))
    query, node, score = query[order], node[order], score[order]
    fresh = np.append(True, (query[1:] != query[:-1]) | (node[1:] != node[:-1]))[: len(query)]
    query, node, score = query[fresh], node[fresh], score[fresh]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], node[kept], score[kept]


def _rank(k: int):
    """Compares the queries and the vectors of each cell and keeps the k nearest of each query."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if vectors.num_rows and queries.num_rows:
            vectors, queries = vectors.sort_by("cell"), queries.sort_by("cell")
            v, q = _matrix(vectors.column("vector")), _matrix(queries.column("vector"))
            node, query = vectors.column("node").to_numpy(), queries.column("node").to_numpy()
            held, asked = vectors.column("cell").to_numpy(), queries.column("cell").to_numpy()
            squares = (v**2).sum(axis=1)
            for cell in np.intersect1d(held, asked):
                a, b = np.searchsorted(held, [cell, cell + 1])
                c, d = np.searchsorted(asked, [cell, cell + 1])
                for e in range(c, d, 1024):
                    part = slice(e, min(d, e + 1024))
                    near = squares[a:b] - 2 * q[part] @ v[a:b].T
                    # These sums are rounded, so all that may tie with the k-th are compared exactly.
                    last = np.partition(near, k - 1, axis=1)[:, k - 1 :][:, :1] if b - a > k else np.inf
                    row, column = np.nonzero(near <= last + 1e-12 * v.shape[1] * (squares[a:b].max() + np.abs(near).max()))
                    score = np.empty(len(row))
                    # Squares are summed in order of size, so that equal distances come out equal.
                    for f in range(0, len(row), 1 << 16):
                        some = slice(f, f + (1 << 16))
                        score[some] = np.sqrt(np.sort((v[a:b][column[some]] - q[part][row[some]]) ** 2, axis=1).sum(axis=1))
                    out.append(_best(query[part][row], node[a:b][column], score, k))
        query, node, score = _best(*(np.concatenate(x) for x in zip(*out)), k)
        return pa.table({"query": query, "node": node, "score": score})

    return run


def _search(index: DataFrame, probes: DataFrame, rows: int, k: int) -> DataFrame:
    """Joins vectors and queries on their cells, split into blocks, and ranks them."""
    sizes = index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    parts = F.lit(1 + rows // (8 * BLOCK_ROWS))
    part = F.pmod(F.xxhash64("cell", "block"), parts).cast("int").alias("part")
    index = index.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).select(part, "cell", "node", "vector")
    probes = probes.join(sizes, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))).select(part, "cell", "node", "vector")
    probes = probes.toDF(*probes.columns)  # columns of its own, should both sides come from one table
    return index.groupBy("part").cogroup(probes.groupBy("part")).applyInArrow(_rank(k), _PAIRS)


def nearest(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding", tables: int = 8, functions: int = 6, probes: int = 150) -> DataFrame:
    """The ``k`` nearest other rows of each row for which the condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the Euclidean
    distance in double precision; of equal distances the smaller key comes
    first.  Queries are compared with all rows if their cells hold fewer than
    ``k`` within the distance that the cells were fitted on.
    Vectors that are null, zero, of another length than most, or hold null or non-finite components take no part, nor do null keys.

    ``tables``, ``functions`` (directions in each) and ``probes`` (cells visited
    in each) trade time for recall.  The cell width is fitted on SAMPLE_ROWS vectors.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if not usual:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    size = usual["size"]
    rows = rows.filter(F.size("vector") == size)
    # The sample: the vectors of the smallest hashes, so that it is the same each time.
    picked = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS)
    gap = picked.groupBy().applyInArrow(_gauge(k), "gap double").first()["gap"]
    hashing = _Hashing(size, WIDTH * gap, tables, functions, probes)

    # Equal vectors are searched once, by the smallest of their keys.  Only k + 1 of them can be among a query's nearest.
    rows = rows.withColumn("hash", F.xxhash64("vector"))
    upwards = Window.partitionBy("hash").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = materialize(rows.withColumns({"place": F.row_number().over(upwards), "node": F.first("id").over(upwards)}).filter(F.col("place") <= k + 1))
    distinct = first.filter("place = 1")
    asking = materialize(rows.filter("asks").select("hash", F.col("id").alias("query_id")).join(distinct.select("hash", "node"), "hash").select("node", "query_id"))
    queries = distinct.join(asking.select("node").distinct(), "node", "left_semi")
    total = distinct.count()

    index = _with_cells(distinct, hashing.cells, tables)
    visited = _with_cells(queries, hashing.probed, tables * min(probes, 3**functions)).distinct()
    found = materialize(_search(index, visited, total * tables, k + 1))
    # Cells suit neighbours up to the distance they were fitted on.  Where the k-th one found is farther away, nearer ones may lie in cells not visited.
    nearby = found.distinct().groupBy("query").agg(F.sort_array(F.collect_list("score")).alias("scores"))
    settled = nearby.filter((F.size("scores") >= min(k + 1, total)) & (F.get("scores", F.lit(min(k + 1, total) - 1)) <= gap))
    short = queries.join(settled.select(F.col("query").alias("node")), "node", "left_anti")
    if not short.isEmpty():
        everywhere = lambda df: df.select("node", "vector", F.lit(0).cast("long").alias("cell"))
        found = found.union(_search(everywhere(distinct), everywhere(short), total, k + 1))

    near = found.distinct().join(first.select("node", "id"), "node")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).filter(F.col("place") <= k + 1)
    near = asking.join(near.select(F.col("query").alias("node"), "id", "score"), "node").filter("id <> query_id")
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).filter(F.col("rank") <= k)
    return near.select("query_id", "rank", F.col("id").alias(key), "score")
