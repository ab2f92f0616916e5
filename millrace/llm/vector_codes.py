"""Compress embeddings to one short code for each part, by codebooks learned from all vectors.

Each part position has its own codebook, improved by Lloyd's rounds: parts choose their nearest
entry, entries move to the mean of their parts. All numbers are whole, so the result does not
depend on how Spark deals the rows. A part keeps its exact distance. While the entry it chose
stays where it is, only entries that moved can be nearer, so it is compared with those alone;
parts whose entry moved are compared with the whole codebook. Later rounds move few entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.store import written
from millrace.llm.vectors import finite_vectors

#: Greatest magnitude of a scaled component: sums of squared differences fit into a long.
MOST = 2.0**28

#: A label's sum of errors is joined in this many parts, as one label may have most rows.
LABEL_PARTS = 32

_STATE = "vec_id long, label string, v binary, code binary, distance binary"


def choose(v: np.ndarray, code: np.ndarray, distance: np.ndarray, books: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance to it, ties to the lower entry.

    `v` is rows x parts x width, `books` parts x entries x width. `code` and `distance` are from
    the last choice; `moved` says for each part and entry whether it has moved since.
    """
    code, distance = code.copy(), distance.copy()

    def compare(part: int, rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = ((v[rows, part][:, None] - books[part, entries][None]) ** 2).sum(2)
        best = far.argmin(1)
        return entries[best], far[np.arange(len(rows)), best]

    for part in range(v.shape[1]):
        lost = moved[part][code[:, part]]
        rows, rivals = np.flatnonzero(lost), np.flatnonzero(moved[part])
        if len(rows):
            code[rows, part], distance[rows, part] = compare(part, rows, np.arange(books.shape[1]))
        rows = np.flatnonzero(~lost)
        if len(rows) and len(rivals):
            entry, far = compare(part, rows, rivals)
            nearer = (far < distance[rows, part]) | ((far == distance[rows, part]) & (entry < code[rows, part]))
            code[rows[nearer], part], distance[rows[nearer], part] = entry[nearer], far[nearer]
    return code, distance


def _table(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    """Rows of equally long binaries as an array of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, *shape)


def _binaries(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _chosen(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The table of vectors with every part's choice renewed."""
    parts, _, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                v = _table(b.column("v"), np.int32, parts, width).astype(np.int64)
                code, distance = _table(b.column("code"), np.uint8, parts), _table(b.column("distance"), np.int64, parts)
                code, distance = choose(v, code, distance, books, moved)
                yield pa.record_batch([b.column("vec_id"), b.column("label"), b.column("v"), _binaries(code), _binaries(distance)], ["vec_id", "label", "v", "code", "distance"])

    return state.mapInArrow(rows, _STATE)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay.

    Every task sends one row of sums for each entry it saw.
    """
    parts, entries, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for b in batches:
            if b.num_rows:
                v, code = _table(b.column("v"), np.int32, parts, width), _table(b.column("code"), np.uint8, parts)
                for part in range(parts):
                    counted = np.concatenate([v[:, part], np.ones((len(v), 1))], axis=1).astype(np.int64)
                    np.add.at(total, part * entries + code[:, part].astype(np.int64), counted)
        used = np.flatnonzero(total[:, -1])
        yield pa.record_batch([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["entry", "total"])

    sums = state.select("v", "code").mapInArrow(rows, "entry long, total array<long>").select("entry", F.posexplode("total").alias("at", "x"))
    books = books.reshape(-1, width).copy()
    totals = np.zeros((len(books), width + 1), dtype=np.int64)
    for entry, at, x in sums.groupBy("entry", "at").agg(F.sum("x")).collect():
        totals[entry, at] = x
    used = totals[:, -1] > 0
    books[used] = totals[used, :-1] // totals[used, -1:]
    return books.reshape(parts, entries, width)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of the vectors: vec_id, code, error, label_error, codebooks_sha256.

    Components x count as floor(scale * x). Codebooks (256 entries at most) start as the vectors
    of least vec_id. `code` has two hex digits for each part, `error` is the sum of its squared
    distances, `label_error` that of all vectors with the same label, null ones together, and the
    digest is of all final entries.

    Null and empty vectors, those with null or non-finite components and those with components
    beyond 2**28 / scale are left out. Short vectors end in zeros, up to a whole number of equal
    parts. Repeated rows count each. With fewer vectors than entries the codebooks are smaller.
    """
    whole = F.transform("v", lambda x: F.floor(x * float(scale)).cast("double"))
    small = finite_vectors(vectors, "label").withColumn("v", whole).filter(F.forall("v", lambda x: F.abs(x) <= MOST))
    small = small.withColumn("v", F.transform("v", lambda x: x.cast("int"))).withColumn("label", F.col("label").cast("string"))
    first = np.array([r["v"] for r in small.orderBy("vec_id", "v").limit(entries).collect()], dtype=np.int64)
    if not len(first):
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    first = np.pad(first, ((0, 0), (0, -first.shape[1] % parts)))
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = parts * books.shape[2]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                v = np.asarray(b.column("v").flatten(), dtype=np.int32).reshape(b.num_rows, -1)
                v = np.pad(v, ((0, 0), (0, width - v.shape[1])))
                nothing = np.zeros((len(v), parts), dtype=np.int64)
                yield pa.record_batch([b.column("vec_id"), b.column("label"), _binaries(v), _binaries(nothing.astype(np.uint8)), _binaries(nothing)], ["vec_id", "label", "v", "code", "distance"])

    state = small.mapInArrow(packed, _STATE)
    moved = np.ones(books.shape[:2], dtype=bool)
    for _ in range(rounds):
        state = written(_chosen(state, books, moved), "vector-codes")
        means = _means(state, books)
        moved, books = (means != books).any(2), means
        if not moved.any():
            break
    state = written(_chosen(state, books, moved).drop("v"), "vector-codes")
    return _described(state, books)


def _described(state: DataFrame, books: np.ndarray) -> DataFrame:
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                error = _table(b.column("distance"), np.int64, len(books)).sum(1)
                codes = pa.array([c.hex() for c in b.column("code").to_pylist()], pa.string())
                yield pa.record_batch([b.column("vec_id"), b.column("label"), codes, pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = state.mapInArrow(rows, "vec_id long, label string, code string, error long")
    # A null label joins as "", others behind a mark.
    coded = coded.withColumn("label", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))))
    spread = coded.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PARTS)).cast("int"))
    return spread.join(sums, ["label", "part"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
