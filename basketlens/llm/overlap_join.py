"""Jaccard similarity join of documents on their word n-grams, by vertical
partitioning.

Every document is a set of hashed n-grams. The global order of n-grams is cut
into fragments, and each fragment sees its part of every document:

1. In each fragment, the n-grams found in two or more different documents are
   counted; summed over fragments this bounds what a document can share with
   any other. A document that shares too little leaves here, without ever
   having been paired.
   An n-gram that very many documents hold would fill a fragment by itself: such
   n-grams are counted beforehand, and stay with their documents.
2. The rest keep their shared n-grams, rarest first. Two linked documents must
   agree on one of their first few, so those tie candidates into clusters.
3. Within a cluster, blocks of documents of fitting sizes are compared fragment by fragment:
   partial overlaps of all pairs of the block are counted in each fragment of
   the order and summed per pair. Only what ties the linked documents together
   leaves the task, never the pairs.

The result is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.blocks import LINKS, fitting_block_pairs, list_rows, tied
from basketlens.llm.hashed_words import mixed, shingle_sets
from basketlens.operators.components import connected_components
from basketlens.session import output_root
from basketlens.sources.store import replace_table

#: Documents of a cluster that one task holds from either side of a comparison.
BLOCK = 256
#: Distinct n-grams whose partial overlaps are counted at once.
FRAGMENT_WIDTH = 4096
#: N-grams of all documents in one fragment, on average.
FRAGMENT_HELD = 4_000_000
#: N-grams that a task gathers before it deals them out to the fragments.
SENT_AT_ONCE = 2_000_000
#: An n-gram is common if one in so many documents holds it. There can be at most this many common
#: n-grams for each n-gram of an average document, so their list stays small at any size.
COMMON = 1000


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit name of a set of n-grams, the same for equal sets."""
    total = mixed(np.add.reduce(mixed(grams), keepdims=True) + np.uint64(len(grams)))
    return int(total.view(np.int64)[0])


def _frequent(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that may be common, going by these different sets, and how many of the sets hold each."""
    grams, counts = np.unique(np.concatenate(sets), return_counts=True)
    keep = counts >= max(4, len(sets) / (2 * COMMON))
    return grams[keep].view(np.int64), counts[keep]


def _described(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size and name of each document's set; now and then a row also lists n-grams frequent until there."""
    for batch in batches:
        sizes, names, frequent = [], [], []
        sets, held = {}, 0
        for grams in shingle_sets(batch.column(1), n):
            sizes.append(len(grams))
            names.append(_set_id(grams))
            if names[-1] not in sets:
                sets[names[-1]] = grams
                held += len(grams)
            full = held >= SENT_AT_ONCE or len(sizes) == len(batch)
            frequent.append(_frequent(list(sets.values())) if full else (None, None))
            if full:
                sets, held = {}, 0
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             *(pa.array([x[k] for x in frequent], pa.list_(pa.int64())) for k in (0, 1))],
            ["doc_id", "n_shingles", "set_id", "frequent", "holders"])


class _Common:
    """The common n-grams in order, and about how many documents hold each."""

    def __init__(self, grams: np.ndarray, holders: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.holders = grams[order], holders[order]

    def held_by(self, grams: np.ndarray) -> np.ndarray:
        """Documents that hold each of ``grams``, 0 for those that aren't common."""
        if not len(self.grams):
            return np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.holders[at], 0)


def _common(described: DataFrame, documents: int) -> _Common:
    """N-grams that one in ``COMMON`` documents holds; no link depends on how exact these counts are."""
    found = (described.select(F.inline(F.arrays_zip("frequent", "holders"))).groupBy("frequent")
             .agg(F.sum("holders").alias("holders")).where(F.col("holders") * COMMON >= documents).toArrow())
    return _Common(found.column("frequent").to_numpy(), found.column("holders").to_numpy())


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _cut_up(batches: Iterator[pa.RecordBatch], n: int, fragments: int, common: _Common) -> Iterator[pa.RecordBatch]:
    """Rows for each fragment: some documents with n-grams there, and those n-grams.

    A set that this task has sent before isn't sent again, so a large group of
    copies reaches a fragment as one document for each task at most.
    """
    seen: set[int] = set()
    sets, names, held = [], [], 0
    for batch in batches:
        for grams in shingle_sets(batch.column(1), n):
            if len(grams) and (name := _set_id(grams)) not in seen:
                seen.add(name)
                sets.append(grams)
                names.append(name)
                held += len(grams)
                if held >= SENT_AT_ONCE:
                    yield _by_fragment(sets, names, fragments, common)
                    sets, names, held = [], [], 0
    if sets:
        yield _by_fragment(sets, names, fragments, common)


def _by_fragment(sets: list[np.ndarray], names: list[int], fragments: int, common: _Common) -> pa.RecordBatch:
    """An n-gram goes to the fragment of its place in the order; a common one is dealt out by set."""
    sizes = np.array([len(x) for x in sets], np.int32)
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    part = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
    everywhere = common.held_by(grams.view(np.int64)) > 0
    part[everywhere] = np.array(names, np.int64)[owner[everywhere]] % fragments
    order = np.argsort(part, kind="stable")
    grams, owner, part = grams[order].view(np.int64), owner[order], part[order]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))))
    held = np.diff(np.append(new, len(owner))).astype(np.int32)
    cut = np.searchsorted(part, np.arange(fragments + 1))
    docs = np.searchsorted(new, cut)
    return pa.record_batch(
        [pa.array(np.arange(fragments), pa.int32()),
         _lists(np.array(names, np.int64)[owner[new]], docs, pa.int64()),
         _lists(sizes[owner[new]], docs, pa.int32()), _lists(held, docs, pa.int32()),
         _lists(grams, cut, pa.int64())], ["part", "sets", "sizes", "held", "grams"])


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return list_rows(table, name)[0]


def _shared(table: pa.Table, parts: int, common: _Common) -> pa.Table:
    """Of one fragment: the n-grams held by two sets or more, dealt out by set."""
    held = _flat(table, "held")
    sets, sizes = np.repeat(_flat(table, "sets"), held), np.repeat(_flat(table, "sizes"), held)
    grams = _flat(table, "grams")
    order = np.argsort(grams)
    run = grams[order]
    same = run[1:] == run[:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False) | (common.held_by(run) > 0)]
    grams, sets, sizes = grams[order], sets[order], sizes[order]
    order = np.lexsort((sets, grams))  # a set sent by two tasks counts once
    grams, sets, sizes = grams[order], sets[order], sizes[order]
    once = np.insert((grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1]), 0, True)[:len(grams)]
    grams, sets, sizes = grams[once], sets[once], sizes[once]
    new = np.flatnonzero(np.insert(grams[1:] != grams[:-1], 0, True)[:len(grams)])
    counts = np.diff(np.append(new, len(grams)))
    found = common.held_by(grams)
    found = np.where(found > 0, found, np.repeat(counts, counts))
    keep = found > 1
    grams, sets, sizes, found = grams[keep], sets[keep], sizes[keep], found[keep]
    part = (sets.view(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((sets, part))
    grams, sets, sizes, found, part = (x[order] for x in (grams, sets, sizes, found, part))
    new = np.flatnonzero(np.insert(sets[1:] != sets[:-1], 0, True)[:len(sets)])
    held = np.diff(np.append(new, len(sets))).astype(np.int32)
    there = np.unique(part)
    cut = np.append(np.searchsorted(part, there), len(part))
    docs = np.searchsorted(new, cut)
    return pa.table(
        [pa.array(there, pa.int32()), _lists(sets[new], docs, pa.int64()),
         _lists(sizes[new], docs, pa.int32()), _lists(held, docs, pa.int32()),
         _lists(grams, cut, pa.int64()), _lists(found, cut, pa.int64())],
        ["part", "sets", "sizes", "held", "grams", "found"])


def _candidates(table: pa.Table, percent: int) -> pa.Table:
    """Sets that share enough n-grams to link with any other; their n-grams rarest first."""
    held = _flat(table, "held")
    sets, sizes = np.repeat(_flat(table, "sets"), held), np.repeat(_flat(table, "sizes"), held)
    grams, found = _flat(table, "grams"), _flat(table, "found")
    order = np.lexsort((grams, found, sets))
    sets, sizes, grams = sets[order], sizes[order].astype(np.int64), grams[order]
    new = np.flatnonzero(np.insert(sets[1:] != sets[:-1], 0, True)[:len(sets)])
    shared = np.diff(np.append(new, len(sets)))
    needed = -(-percent * sizes[new] // 100)
    keep = shared >= needed
    grams = grams[np.repeat(keep, shared)]
    return pa.table(
        [pa.array(sets[new][keep], pa.int64()), pa.array(sizes[new][keep], pa.int64()),
         pa.array((shared - needed + 1)[keep], pa.int32()),
         _lists(grams, np.insert(np.cumsum(shared[keep]), 0, 0), pa.int64())],
        ["set_id", "n_shingles", "n_first", "grams"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair: partial counts of each fragment of the order, summed."""
    sides, total = (left, right), np.zeros((len(left), len(right)), np.float32)
    grams = [np.concatenate(x) for x in sides]
    owner = [np.repeat(np.arange(len(x)), [len(g) for g in x]) for x in sides]
    common = np.intersect1d(*grams)
    place = [np.searchsorted(common, g) for g in grams]
    hit = [common[np.minimum(p, len(common) - 1)] == g if len(common) else np.zeros(len(g), bool)
           for p, g in zip(place, grams)]
    place, owner = [p[h] for p, h in zip(place, hit)], [o[h] for o, h in zip(owner, hit)]
    for start in range(0, len(common), FRAGMENT_WIDTH):
        width = min(FRAGMENT_WIDTH, len(common) - start)
        held = []
        for p, o, docs in zip(place, owner, sides):
            inside = (p >= start) & (p < start + width)
            held.append(np.zeros((len(docs), width), np.float32))
            held[-1][o[inside], p[inside] - start] = 1
        total += held[0] @ held[1].T
    return total


def _compared(key: tuple, table: pa.Table, percent: int) -> pa.Table:
    """Links inside one pair of blocks: for each document its root there and its number of links."""
    _, i, j = (k.as_py() for k in key)
    ids = table.column("member").to_numpy()
    order = np.argsort(ids)
    ids, sizes = ids[order], table.column("n_shingles").to_numpy()[order]
    copies, block = table.column("copies").to_numpy()[order], table.column("block").to_numpy()[order]
    flat, bounds = list_rows(table, "grams")
    sets = [flat[bounds[k]:bounds[k + 1]] for k in order]
    a = np.flatnonzero(block == i)
    b = np.flatnonzero(block == j)
    linked = np.zeros((len(ids), len(ids)), bool)
    if len(a) and len(b):
        common = _overlaps([sets[k] for k in a], [sets[k] for k in b]).astype(np.int64)
        union = sizes[a][:, None] + sizes[b][None, :] - common
        found = 100 * common >= percent * union
        linked[np.ix_(a, b)] = found
        linked[np.ix_(b, a)] = found.T
        np.fill_diagonal(linked, False)
    return tied(ids, copies, linked)


def overlap_join(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without ASCII white space, A-Z lower-cased. Returns for each document
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest
    ``doc_id`` reachable by links, its own included) and ``n_links`` (documents
    it is linked with directly). A null or empty text has an empty set and links
    with nothing. Rows with equal ``doc_id`` are each returned; a null
    ``doc_id`` is kept, has a null component and takes no part in links.
    """
    spark = docs.sparkSession
    root = output_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = replace_table(texts.mapInArrow(
        lambda b: _described(b, n), "doc_id long, n_shingles long, set_id long, frequent array<long>, holders array<long>"), root, "shingle_sets")
    # As many fragments as keep each of them in memory, however many documents there are.
    documents, held = described.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // FRAGMENT_HELD))
    common = _common(described, documents)
    described = described.drop("frequent", "holders")
    classes = (described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("copies")))

    segments = "part int, sets array<long>, sizes array<int>, held array<int>, grams array<long>"
    candidates = replace_table(
        texts.where("doc_id is not null").mapInArrow(lambda b: _cut_up(b, n, parts, common), segments)
        .groupBy("part").applyInArrow(lambda t: _shared(t, parts, common), segments + ", found array<long>")
        .groupBy("part").applyInArrow(lambda t: _candidates(t, percent),
                                      "set_id long, n_shingles long, n_first int, grams array<long>")
        .join(classes, "set_id").drop("set_id"), root, "shingle_candidates")

    first = candidates.select("member", F.explode(F.slice("grams", 1, F.col("n_first"))).alias("gram"))
    leaders = first.groupBy("gram").agg(F.min("member").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ties = first.join(leaders, "gram").where("member <> leader").select("member", "leader").distinct()
    clusters = connected_components(ties, "member", "leader")
    # Linked sets differ in size by a factor of 100 / percent at most, so by one level at most.
    level = F.floor(F.log("n_shingles") / (math.log(100 / min(percent, 99)) + 1e-9)).cast("int")
    placed = fitting_block_pairs(candidates.join(clusters.withColumnRenamed("vertex", "member"), "member"),
                                 "component", level, BLOCK)
    links = replace_table(placed.groupBy("component", "i", "j").applyInArrow(
        lambda key, t: _compared(key, t, percent), LINKS), root, "shingle_links")

    groups = connected_components(links.where("member <> root"), "member", "root")
    counted = links.groupBy("member").agg(F.sum("n_links").alias("other_links"))
    resolved = (classes.join(counted, "member", "left")
                .join(groups.withColumnRenamed("vertex", "member"), "member", "left")
                .select("set_id", F.coalesce("component", "member").alias("component_id"),
                        (F.coalesce("other_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linkable = described.withColumn("set_id", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("set_id")))
    return linkable.join(resolved, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def ngram_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word n-grams, similarity of 0.85 or more."""
    return overlap_join(spark.read.parquet(f"{folder}/documents.parquet"), n=4, percent=85)
