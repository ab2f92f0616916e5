"""Codes and whitened components of embeddings against plain versions, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import neighbors, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label int"
ODD = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [float("inf")] * 16, None)]


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centres, some equal, one short, one row repeated, null labels."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 16))
    rows = [(i, [float(x) for x in centres[i % 5] + rng.normal(size=16) / 4], int(i % 3) if i % 7 else None) for i in range(300)]
    rows += [(300 + i, rows[9][1], 2) for i in range(30)] + [(400, [0.5] * 10, None)]
    return [*rows, rows[5]]


def _matrix(rows):
    return np.array([v + [0.0] * (16 - len(v)) for _, v, _ in rows])


def test_codes_equal_comparing_every_part_with_every_entry(spark, vectors):
    rows = sorted(vectors, key=lambda r: r[0])
    x = np.floor(4096 * _matrix(rows)).astype(int).reshape(len(rows), 8, 2)
    books = np.array(sorted(zip([r[0] for r in rows], x.tolist()))[:16], dtype=object)[:, 1]
    books = np.array(books.tolist())
    nearest = lambda: ((x[:, None] - books[None]) ** 2).sum(3)
    for _ in range(6):
        code = nearest().argmin(1)
        for part in range(8):
            for entry in range(16):
                own = x[code[:, part] == entry, part]
                books[entry, part] = own.sum(0) // len(own) if len(own) else books[entry, part]
    code, error = nearest().argmin(1), nearest().min(1).sum(1)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    by_label = {label: int(sum(e for e, r in zip(error, rows) if r[2] == label)) for label in {r[2] for r in rows}}
    want = sorted((r[0], bytes(c.astype(np.uint8)).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, code, error))
    made = spark.createDataFrame(vectors + ODD, SCHEMA).withColumns({"v": F.lit(1), "code": F.lit("x"), "part": F.lit(None)})
    assert sorted(map(tuple, vector_codes.compress(made).collect())) == want


def test_parts_compare_only_with_entries_that_moved():
    """A choice renewed step by step is the same as one made from nothing, ties included."""
    rng = np.random.default_rng(8)
    v = rng.integers(0, 6, (500, 4, 2))
    books = rng.integers(0, 6, (4, 9, 2))
    code, distance = np.zeros((500, 4), np.uint8), np.zeros((500, 4), np.int64)
    moved = np.ones((4, 9), dtype=bool)
    for _ in range(20):
        code, distance = vector_codes.choose(v, code, distance, books, moved)
        far = ((v[:, :, None] - books[None]) ** 2).sum(3)
        assert (code == far.argmin(2)).all() and (distance == far.min(2)).all()
        moved = rng.random((4, 9)) < 0.2
        books = np.where(moved[..., None], rng.integers(0, 6, books.shape), books)


def test_whitened_values_equal_a_local_decomposition(spark, vectors):
    x = np.floor(1024 * _matrix(vectors)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:8]
    want = (x - total / n) @ axes[:, order] / np.sqrt(values[order])
    deviation = {r[0]: int(d) for r, d in zip(vectors, ((n * x - total) ** 2).sum(1))}
    found = whitening.whiten(spark.createDataFrame(vectors + ODD, SCHEMA).withColumn("index", F.lit("x"))).collect()
    assert len(found) == 8 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert all(r.deviation == deviation[r.vec_id] for r in found)
    for c in range(8):
        assert {round(r.explained, 9) for r in found if r.component == c + 1} == {round(values[order[c]] / values.sum(), 9)}
        got = {r.vec_id: r.whitened for r in found if r.component == c + 1}
        plain = {r[0]: w for r, w in zip(vectors, want[:, c])}
        sign = np.sign(got[0] * plain[0])
        assert all(abs(got[i] - sign * w) < 1e-6 for i, w in plain.items())


def test_many_blocks_add_up_in_many_tasks(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    assert whitening.whiten(spark.createDataFrame(vectors, SCHEMA)).first().identity_error < 1e-9


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame(ODD, SCHEMA)
    assert whitening.whiten(empty).isEmpty() and vector_codes.compress(empty).isEmpty()
    equal = spark.createDataFrame([(i, [1.0, 2.0, 3.0], 1) for i in range(5)], SCHEMA)
    assert whitening.whiten(equal).isEmpty()
    assert {(r.code, r.error, r.label_error) for r in vector_codes.compress(equal).collect()} == {("00" * 8, 0, 0)}
    line = spark.createDataFrame([(i, [1.0 * i, 2.0 * i], 1) for i in range(5)], SCHEMA)
    assert {(r.component, round(r.explained, 9)) for r in whitening.whiten(line).collect()} == {(1, 1.0)}


def test_vectors_are_copied_only_where_a_query_visits(spark, monkeypatch):
    """Made-up vectors in far clusters: queries stay in their own, and the results are those of all products."""
    monkeypatch.setattr(neighbors, "QUERY_ROWS", 8)
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    # A query's best products lie in its own direction.
    x = np.floor(np.eye(10)[np.arange(400) % 10] * 1000 + rng.normal(size=(400, 10)) * 9)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<double>")
    visiting, dealt = neighbors.deal_to_cells(table, every=7, k=5, pivots=40)
    parts = visiting.select("part").distinct().count()
    assert parts == 8 and dealt.count() < 400 * parts / 2
    assert dealt.select("cell", "part").distinct().exceptAll(visiting.select("cell", "part").distinct()).isEmpty()
    found = {}
    for r in neighbors.nearest_by_product(table, every=7, pivots=40).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == {q: sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:5] for q in range(0, 400, 7)}
    assert neighbors.nearest_by_product(table.limit(0)).isEmpty()
