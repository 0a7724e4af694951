"""Near-duplicate embeddings: random-hyperplane sign hashing in several tables,
exact cosine verification and distributed connected components.

Vectors whose signs agree on all hyperplanes of a table meet in a bucket of that
table. Buckets are compared in blocks of bounded size, and a pair that meets in
several tables counts in the first only. The number of hyperplanes follows the
number of vectors of a label, so that buckets stay small; the number of tables
follows from it, so that the chance of missing a pair right at the threshold
stays the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.blocks import LINKS, block_pairs, list_rows, tied
from basketlens.operators.components import connected_components
from basketlens.session import output_root
from basketlens.sources.store import replace_table

#: Vectors of a bucket that one task holds from either side of a comparison.
BLOCK = 512
#: Vectors that a bucket should hold on average.
BUCKET = 100
#: Chance of missing a pair whose similarity is just the threshold.
MISS = 1e-5


def tables_for(n: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes of a table and number of tables for labels of up to ``n`` vectors."""
    planes = min(24, max(1, round(math.log2(max(2.0, n / BUCKET)))))
    agree = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(MISS) / math.log1p(-agree)))


def _signed(batches: Iterator[pa.RecordBatch], planes: int, tables: int) -> Iterator[pa.RecordBatch]:
    normals: dict[int, np.ndarray] = {}
    weights = (1 << np.arange(planes)).astype(np.int32)
    for batch in batches:
        flat, bounds = list_rows(pa.Table.from_batches([batch]), "embedding")
        codes = np.zeros((len(batch), tables), np.int32)
        widths = np.diff(bounds)
        for width in np.unique(widths):
            if width not in normals:
                normals[width] = np.random.default_rng(width).standard_normal((width, tables * planes))
            own = np.flatnonzero(widths == width)
            values = flat[bounds[own][:, None] + np.arange(width)].astype(np.float64)
            codes[own] = (values @ normals[width] > 0).reshape(len(own), tables, planes) @ weights
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * tables, pa.int32()),
                                         pa.array(codes.ravel(), pa.int32()))
        yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "codes"])


def _compared(key: tuple, table: pa.Table, threshold: float) -> pa.Table:
    _, number, _, i, j = (k.as_py() for k in key)
    table = table.sort_by("member")
    ids, copies = table.column("member").to_numpy(), table.column("copies").to_numpy()
    block = table.column("block").to_numpy()
    flat, bounds = list_rows(table, "embedding")
    widths = np.diff(bounds)
    codes = list_rows(table, "codes")[0].reshape(len(ids), -1)
    linked = np.zeros((len(ids), len(ids)), bool)
    for width in np.unique(widths):
        a = np.flatnonzero((block == i) & (widths == width))
        b = np.flatnonzero((block == j) & (widths == width))
        sides = []
        for own in (a, b):
            values = flat[bounds[own][:, None] + np.arange(width)].astype(np.float64)
            values /= np.abs(values).max(axis=1, keepdims=True, initial=1e-300)
            sides.append(values / np.sqrt((values * values).sum(axis=1, keepdims=True)))
        found = sides[0] @ sides[1].T >= threshold
        for earlier in range(number):
            found &= codes[a, earlier][:, None] != codes[b, earlier][None, :]
        linked[np.ix_(a, b)] |= found
        linked[np.ix_(b, a)] |= found.T
    np.fill_diagonal(linked, False)
    return tied(ids, copies, linked)


def vector_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine similarity is ``threshold`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. Returns for each vector ``vec_id``,
    ``n_links`` (other vectors linked with it directly), ``component_id`` (the
    smallest ``vec_id`` reachable by links) and ``kept`` (it is that smallest
    one). Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty or zero or hold null, infinite or NaN parts,
    and those without a label or ``vec_id``, link with nothing; vectors of
    different lengths never link.
    """
    spark, root = vectors.sparkSession, output_root(vectors.sparkSession)
    # Single-precision vectors travel as they are; they are compared in double precision.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast(kind).alias("embedding"), "label")
    sound = F.expr("""vec_id is not null and label is not null and exists(embedding, x -> x <> 0)
                      and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))""")
    named = rows.withColumn("vector_key", F.when(sound, F.xxhash64("label", "embedding")))
    classes = replace_table(
        named.where("vector_key is not null").groupBy("label", "embedding", "vector_key")
        .agg(F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies")), root, "vector_classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    planes, tables = tables_for(largest, threshold)
    signed = classes.select("member", "copies", "label", "embedding").mapInArrow(
        lambda b: _signed(b, planes, tables),
        f"member long, copies long, label {dict(rows.dtypes)['label']}, embedding {kind}, codes array<int>")
    met = signed.select("*", F.posexplode("codes").alias("number", "code"))
    links = replace_table(
        block_pairs(met, ["label", "number", "code"], BLOCK).groupBy("label", "number", "code", "i", "j")
        .applyInArrow(lambda key, t: _compared(key, t, threshold), LINKS), root, "vector_links")
    groups = connected_components(links.where("member <> root"), "member", "root")
    counted = links.groupBy("member").agg(F.sum("n_links").alias("other_links"))
    resolved = (classes.drop("embedding", "label").join(counted, "member", "left")
                .join(groups.withColumnRenamed("vertex", "member"), "member", "left")
                .select("vector_key", F.coalesce("component", "member").alias("component_id"),
                        (F.coalesce("other_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (named.select("vec_id", "vector_key").join(resolved, "vector_key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, label by label."""
    return vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
