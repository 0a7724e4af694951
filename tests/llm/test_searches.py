"""Vector and lexical search against SQL and against comparing everything."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from basketlens.llm import lexical_search as lexical, reference_sql, vector_search
from basketlens.llm.lexical_search import lexical_search, lexical_search_job, resolved
from basketlens.llm.vector_search import top_products, vector_search_job, whole_vectors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("vector_search", vector_search_job), ("lexical_search", lexical_search_job)])
def test_searches_equal_sql(spark, data_root, name, job, folder):
    path, con = os.path.join(data_root, folder), duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    expected = con.execute(reference_sql(name)).fetchall()
    assert sorted(tuple(r) for r in job(spark, path).collect()) == sorted(expected) and expected


def test_vector_search_over_many_blocks(spark, monkeypatch):
    """Ties, copies, odd vectors and huge numbers, with blocks of a few rows."""
    for name, size in (("ROWS_HELD", 40), ("QUERIES_HELD", 7), ("SCORES_HELD", 100), ("LISTED", 1)):
        monkeypatch.setattr(vector_search, name, size)
    random = np.random.default_rng(1)
    rows = [(k, [float(x) for x in np.round(random.standard_normal(3), 1)]) for k in range(150)]
    rows += [(200 + k, [0.5, -0.5, 1.0]) for k in range(60)] + [(0, rows[0][1]), (300, None), (301, [None, 1.0, 1.0]), (302, [float("nan")] * 3),
             (303, []), (304, [1.0]), (305, [1e12, 1e12, 2.0]), (None, [1.0, 2.0, 3.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, parts string")
    whole = whole_vectors(frame)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(whole, whole.where("vec_id % 5 = 0"), k=4).collect()}
    sound = {k: [int(np.floor(256 * x)) for x in v] for k, v in rows
             if k is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = {}
    for q in (q for q in sound if q % 5 == 0):
        scores = sorted((-min(sum(a * b for a, b in zip(sound[q], v)), 2 ** 63 - 1), k)
                        for k, v in sound.items() if k != q and len(v) == len(sound[q]))
        expected |= {(q, i + 1): (k, -s) for i, (s, k) in enumerate(scores[:4])}
    assert got == expected
    empty = frame.where("false")
    assert top_products(whole_vectors(empty), whole_vectors(frame)).count() == top_products(whole_vectors(frame), whole_vectors(empty)).count() == 0


def test_intervals_close_on_the_best_documents():
    random = np.random.default_rng(2)
    for _ in range(200):
        n, k = int(random.integers(1, 40)), int(random.integers(1, 8))
        lists, whole = [], np.zeros(n, np.int64)
        for _ in range(random.integers(0, 6)):
            docs = random.permutation(n)[:random.integers(0, n + 1)]
            impacts = np.sort(random.integers(0, 10 ** int(random.integers(1, 6)), len(docs)))[::-1]
            whole[docs] += impacts
            lists.append((docs, impacts))
        scores, best = resolved(lists, n, k)
        least = max(1, np.sort(whole)[max(0, n - k)] if n > k else 1)
        assert (np.flatnonzero(best) == np.flatnonzero(whole >= least)).all()
        assert (scores[best] == whole[best]).all()


def test_lexical_search_of_odd_texts(spark):
    docs = [(1, "Red apple"), (1, "red apple"), (2, None), (3, ""), (4, "apple " * 50_000), (5, "crème brûlée"), (6, "CRÈME"), (None, "red")]
    items = [(1, "RED-apple!", 0), (1, "RED-apple!", 0), (2, None, 0), (3, "crème", 0), (4, "nowhere", 0), (None, "red", 0)]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, terms int")
    asked = spark.createDataFrame(items, "item_id long, text string, id int")
    got = [(r.item_id, r.rank, r.doc_id) for r in lexical_search(frame, asked).orderBy("item_id", "rank").collect()]
    assert got == [(1, 1, 1), (1, 2, 1), (1, 3, 4), (3, 1, 5)]
    assert lexical_search(frame.where("false"), asked).count() == lexical_search(frame, asked.where("false")).count() == 0


@pytest.fixture()
def apart(spark):
    """Small shuffle partitions stay apart, as those of large tables do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_every_block_of_documents_meets_every_question(spark, monkeypatch, apart):
    monkeypatch.setattr(lexical, "DOCUMENTS_HELD", 5)
    monkeypatch.setattr(lexical, "QUESTIONS_HELD", 2)
    docs = spark.createDataFrame([(k, "red apple " + "tree " * (k % 7)) for k in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(k, "apple") for k in range(9)], "item_id long, text string")
    got = [(r.item_id, r.doc_id) for r in lexical_search(docs, items, k=100).orderBy("item_id", "rank").collect()]
    assert got == [(i, d) for i in range(9) for d in sorted(range(60), key=lambda d: (d % 7, d))]


def test_every_block_of_vectors_meets_every_query(spark, monkeypatch, apart):
    monkeypatch.setattr(vector_search, "ROWS_HELD", 5)
    monkeypatch.setattr(vector_search, "QUERIES_HELD", 2)
    whole = spark.createDataFrame([(k, [k, 1]) for k in range(60)], "vec_id long, parts array<long>")
    got = [(r.query_id, r.vec_id) for r in top_products(whole, whole.where("vec_id % 10 = 1"), k=59).orderBy("query_id", "rank").collect()]
    assert got == [(q, v) for q in range(1, 60, 10) for v in range(59, -1, -1) if v != q]


def test_every_row_of_a_repeated_vector_is_found(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 0.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (2, [4.0, 1.0]), (3, [1.0, 1.0])]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    got = [tuple(r) for r in top_products(whole, whole.where("vec_id = 0"), k=4).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 4), (0, 2, 1, 3), (0, 3, 2, 2), (0, 4, 2, 2)]
