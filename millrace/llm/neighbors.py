"""Exact nearest neighbours by inner product, with a Voronoi partition of the vectors.

Every vector belongs to its nearest pivot. From a group's radius follows how high and how low
the products of a query with its members can be. A query visits only groups that can hold one
of its best matches; there, blocks of queries meet blocks of vectors as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.store import written

#: Pivots for small tables; larger ones have one for each block of vectors, up to a number whose
#: vectors fit any task.
PIVOTS, MOST_PIVOTS = 48, 4096
BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and `v`, the whole part of scale * x for every component x.

    Left out: null ids, and null or empty vectors and those with null or non-finite components.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("double"))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine).select(F.col("vec_id").cast("long"), whole.alias("v"))


def matrix(column: pd.Series | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; short ones count as ending in zeros."""
    rows = [np.asarray(x, dtype=np.float64) for x in column]
    out = np.zeros((len(rows), max([width, *map(len, rows)])))
    for i, x in enumerate(rows):
        out[i, : len(x)] = x
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in floating point only while that is."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _nearest(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            m = matrix(b["v"], pivots.shape[1])
            p = np.pad(pivots, ((0, 0), (0, m.shape[1] - pivots.shape[1])))
            square = (m**2).sum(1)[:, None] + (p**2).sum(1)[None] - 2 * m @ p.T
            own = square.argmin(1)
            yield b.assign(cell=own, radius=np.sqrt(((m - p[own]) ** 2).sum(1)))

    return vectors.mapInPandas(rows, "vec_id long, v array<double>, cell int, radius double")


def cells_to_visit(queries: np.ndarray, pivots: np.ndarray, radius: np.ndarray, size: np.ndarray, k: int) -> np.ndarray:
    """For each query and cell, whether the cell can hold one of the query's k best.

    Members' products lie within |query| * radius of the pivot's. Cells taken in the order of
    their lowest product until k vectors besides the query itself are in give a product that
    the k best reach.
    """
    queries = np.pad(queries, ((0, 0), (0, max(0, pivots.shape[1] - queries.shape[1]))))
    middle = queries[:, : pivots.shape[1]] @ pivots.T
    reach = np.sqrt((queries**2).sum(1))[:, None] * radius[None] * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
    order = np.argsort(-(middle - reach), axis=1)
    enough = np.cumsum(size[order], axis=1) >= k + 1
    at = np.where(enough.any(1), enough.argmax(1), len(size) - 1)
    line = np.take_along_axis(middle - reach, np.take_along_axis(order, at[:, None], 1), 1)
    return (middle + reach >= line) | ~enough.any(1)[:, None]


def _solve(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best members of a block for each query."""
    vectors = vectors.sort_values("vec_id", kind="stable")
    ids = vectors["vec_id"].to_numpy()
    out = []
    if len(queries) and len(ids):
        data = matrix(vectors["v"])
        for a in range(0, len(queries), 256):
            part = queries.iloc[a : a + 256]
            own = part["query_id"].to_numpy()
            scores = products(matrix(part["q"]), data)
            taking_part = own[:, None] != ids[None]
            scores = np.where(taking_part, scores, np.iinfo(np.int64).min)
            best = np.argsort(-scores.astype(np.float64) if np.abs(scores[taking_part]).max(initial=0) < 2**53 else -scores, axis=1, kind="stable")[:, :k]
            rows = np.repeat(np.arange(len(own)), best.shape[1])
            kept = taking_part[rows, best.ravel()]
            out.append(pd.DataFrame({"query_id": own[rows][kept], "vec_id": ids[best.ravel()][kept], "score": scores[rows, best.ravel()][kept]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def choose_pivots(vectors: DataFrame, least: int) -> np.ndarray:
    """Vectors picked by a hash, neighbouring ones near each other in the order."""
    n = min(MOST_PIVOTS, max(least, vectors.count() // BLOCK_ROWS))
    pivots = matrix([r["v"] for r in vectors.orderBy(F.xxhash64("vec_id"), "v").limit(n).collect()])
    if not len(pivots):
        return np.zeros((1, 1))
    centres = pivots[: int(np.sqrt(len(pivots)))]
    away = (centres**2).sum(1)[None] - 2 * pivots @ centres.T
    return pivots[np.argsort(away.argmin(1), kind="stable")]


def _at(values: np.ndarray, place: str) -> Column:
    return F.element_at(F.array(*[F.lit(int(n)) for n in values]), F.col(place) + 1)


def deal_to_cells(vectors: DataFrame, every: int, k: int, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors, dealt to the cells, blocks and parts where they meet.

    A part holds queries of neighbouring cells. A cell's vectors are copied only to the parts
    with a query that visits it.
    """
    heads = choose_pivots(vectors, pivots)
    cells = written(_nearest(vectors, heads), "vector-cells")
    is_query = F.col("vec_id") % every == 0
    radius, size, asking = np.zeros(len(heads)), np.zeros(len(heads), dtype=np.int64), np.zeros(len(heads), dtype=np.int64)
    for r in cells.groupBy("cell").agg(F.max("radius").alias("r"), F.count("*").alias("n"), F.count_if(is_query).alias("q")).collect():
        radius[r["cell"]], size[r["cell"]], asking[r["cell"]] = r["r"], r["n"], r["q"]
    blocks = np.maximum(1, -(-size // BLOCK_ROWS))
    asked = cells.filter(is_query).groupBy("vec_id").agg(F.min(F.struct("v", "cell")).alias("least")).select("vec_id", F.col("least.v").alias("q"), F.col("least.cell").alias("cell"))
    place = _at(np.cumsum(asking) - asking, "cell") + F.pmod(F.xxhash64("vec_id"), _at(np.maximum(1, asking), "cell"))
    asked = asked.select("vec_id", "q", F.floor(place / QUERY_ROWS).cast("int").alias("part"))

    def cells_of(b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(cells_to_visit(matrix(b["q"]), heads, radius, size, k) & (size > 0)[None])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            row, cell = cells_of(b)
            n = blocks[cell]
            row, cell = np.repeat(row, n), np.repeat(cell, n)
            block = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            yield pd.DataFrame({"query_id": b["vec_id"].to_numpy()[row], "q": b["q"].to_numpy()[row], "cell": cell, "block": block, "part": b["part"].to_numpy()[row]})

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            row, cell = cells_of(b)
            yield pd.DataFrame({"cell": cell, "part": b["part"].to_numpy()[row]}).drop_duplicates()

    asked = written(asked, "vector-queries")
    visiting = asked.mapInPandas(visits, "query_id long, q array<double>, cell int, block int, part int")
    wanted = written(asked.mapInPandas(visited, "cell int, part int").distinct(), "visited-cells")
    block = F.pmod(F.xxhash64("vec_id", "v"), _at(blocks, "cell")).cast("int").alias("block")
    return visiting, cells.join(wanted, "cell").select("vec_id", "v", "cell", block, "part")


def nearest_by_product(vectors: DataFrame, every: int = 50, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest products with each query.

    `vectors` is as `quantize` returns it; ids divisible by `every` are the queries. Ties go to
    the smaller vec_id. Rows with the query's own id are no candidates. Other repeated rows
    are candidates each; of repeated query ids the least vector asks. An empty table gives no rows.
    """
    visiting, dealt = deal_to_cells(vectors, every, k, pivots)
    keys = ["cell", "block", "part"]
    found = visiting.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(lambda key, q, v: _solve(key, q, v, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
