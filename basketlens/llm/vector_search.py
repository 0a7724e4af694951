"""Exact top-k search among embeddings by a three-phase uniform threshold.

A score is an inner product, summed over fragments of the vectors' parts. First,
every block of vectors lists the best partial scores of each fragment, and the
listed vectors' whole scores give each query a safe cutoff. A vector that reaches
it must reach an equal share of it in one fragment at least: only such entries are
collected, and only for them the other fragments are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.blocks import list_rows
from basketlens.llm.cells import meet
from basketlens.session import output_root
from basketlens.sources.store import replace_table

FRAGMENTS = 2
#: Best partial scores that a block lists for a query and fragment, beside the k asked for.
LISTED = 64
#: Vectors and queries that one task holds.
ROWS_HELD, QUERIES_HELD = 8192, 4096
#: Partial scores of a fragment that are in memory at once.
SCORES_HELD = 1 << 21


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, parts``: each part times ``scale``, rounded down; unusable vectors are left out."""
    usable = F.expr("""vec_id is not null and embedding is not null
                       and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))""")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("parts")))


def _partial_scores(rows: pa.Table, queries: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Places of some queries and of the rows as wide as they, with the scores of each fragment."""
    (flat, at), (asked, asked_at) = list_rows(rows, "parts"), list_rows(queries, "parts")
    widths, asked_widths = np.diff(at), np.diff(asked_at)
    for width in np.unique(asked_widths):
        own, all_asked = np.flatnonzero(widths == width), np.flatnonzero(asked_widths == width)
        if not len(own):
            continue
        x, q = (values[first[:, None] + np.arange(width)] for values, first in ((flat, at[own]), (asked, asked_at[all_asked])))
        most = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * width
        # doubles hold whole numbers up to 2**53; beyond that, Python's own are exact
        x, q = (v.astype(np.float64 if most < 2 ** 53 else object) for v in (x, q))
        cuts = np.linspace(0, width, min(FRAGMENTS, max(1, width)) + 1).astype(int)
        step = max(1, SCORES_HELD // len(own))
        for first in range(0, len(all_asked), step):
            some = slice(first, first + step)
            yield all_asked[some], own, [q[some, a:b] @ x[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _found(rows: pa.Table, queries: pa.Table, k: int, chosen) -> pa.Table:
    """The best of the entries that ``chosen`` picks by their partial scores, with their whole scores."""
    ids, asked = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    found = [(np.zeros(0, np.int64),) * 3]
    for some, own, parts in _partial_scores(rows, queries):
        q, r = np.nonzero(chosen(some, parts))
        other = asked[some[q]] != ids[own[r]]
        q, r = q[other], r[other]
        scores = np.clip(sum(p[q, r] for p in parts), -2 ** 63, 2 ** 63 - 1).astype(np.int64)
        best = _best(q, ids[own[r]], scores, k)
        found.append((asked[some[q[best]]], ids[own[r[best]]], scores[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])


def _listed(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    def chosen(_, parts):
        held = np.zeros(parts[0].shape, bool)
        most = min(held.shape[1], k + LISTED)
        for part in parts:
            np.put_along_axis(held, np.argpartition(-part, most - 1, axis=1)[:, :most], True, axis=1)
        return held
    return _found(rows, queries, k, chosen).drop_columns("vec_id")


def _sufficient(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    cutoffs = queries.column("cutoff").to_numpy()

    def chosen(some, parts):
        held = np.zeros(parts[0].shape, bool)
        for part in parts:
            held |= part * len(parts) >= cutoffs[some][:, None]
        return held
    return _found(rows, queries, k, chosen)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest inner products.

    Both tables hold ``vec_id`` and ``parts`` (array of whole numbers), as
    ``whole_vectors`` makes them, and ``vectors`` should be stored. Every row of
    ``vectors`` can be found, also where an id repeats; queries of one id are one query.
    Equal scores go to the smaller id. A query never finds its own id, nor vectors of
    another length; where fewer than ``k`` are left, all are returned. Scores stop at the
    limits of 64 bits.
    """
    queries = replace_table(queries.groupBy("vec_id").agg(F.max("parts").alias("parts")), output_root(vectors.sparkSession), "search_queries")
    lists = meet(vectors, queries, ROWS_HELD, QUERIES_HELD, lambda r, q: _listed(r, q, k), "query_id long, score long")
    cutoffs = lists.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("cutoff"))
    limited = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-2 ** 63)))
    limited = replace_table(limited, output_root(vectors.sparkSession), "search_cutoffs")
    found = meet(vectors, limited, ROWS_HELD, QUERIES_HELD, lambda r, q: _sufficient(r, q, k),
                 "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    vectors = replace_table(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), output_root(spark), "whole_vectors")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
