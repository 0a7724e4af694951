"""Ranked lexical search without random access.

Each block of documents holds, for every term of the questions, its postings in
order of impact. A question's lists are read side by side from the top, down to an
ever lower impact, and every document has an interval: what its terms read so far
add up to, and what the unread ends of the other lists could still add. Reading
goes on until no document that can reach the best ones has an open interval, so
membership, order and scores are final. The best of all blocks are ranked at last.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.blocks import list_rows
from basketlens.llm.cells import meet
from basketlens.session import output_root
from basketlens.sources.store import replace_table

#: Documents and questions that one task holds.
DOCUMENTS_HELD, QUESTIONS_HELD = 8192, 1024
#: Bits of the filter that tells which words may occur in a question; its size never grows.
FILTER_BITS = 1 << 20
#: Each turn reads all lists down to this part of the last impact.
STEP = 4

# ASCII letters and digits and all other characters make up terms; only A-Z are lower-cased
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def _counted(batches: Iterator[pa.RecordBatch], held: bytes | None) -> Iterator[pa.RecordBatch]:
    """Replace each text by its number of terms and by those terms that pass the filter, with their counts."""
    known = np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little").tobytes() if held else None
    for batch in batches:
        sizes, terms, counts, ends = [], [], [], [0]
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            words = (text or b"").translate(_TERM_BYTES).split()
            sizes.append(len(words))
            for term, count in Counter(words).items():
                if known is None or known[zlib.crc32(term) % FILTER_BITS]:
                    terms.append(term)
                    counts.append(count)
            ends.append(len(terms))
        ends = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(ends, values)
                 for values in (pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()))]
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n_terms", "terms", "counts"])


def term_counts(texts: DataFrame, key: str, text: str, held: bytes | None = None) -> DataFrame:
    """``id, n_terms, terms, counts`` of every row; a null text has no terms."""
    rows = texts.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(lambda b: _counted(b, held), "id long, n_terms long, terms array<string>, counts array<long>")


def _filter(terms: DataFrame) -> bytes:
    """A bit for every hash that some ``term`` has, 128 KB in all."""
    place = F.crc32("term") % FILTER_BITS
    bit = F.expr("shiftleft(1L, int(crc32(term) & 63))")
    words = (terms.select(F.shiftright(place, 6).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    held = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words:
        held[row.word] = row.bits
    return held.astype("<i8").tobytes()


def resolved(lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Score of each of ``n`` documents, and which of them can be among the ``k`` best.

    Each list holds documents and their impacts, highest first. Scores are exact where the
    second array is true: all documents that reach the k-th best score above 0.
    """
    lower, read = np.zeros(n, np.int64), [0] * len(lists)
    level = max((int(impacts[0]) for _, impacts in lists if len(impacts)), default=0)
    while True:
        level //= STEP
        missing, unread = np.zeros(n, np.int64), 0
        for at, (docs, impacts) in enumerate(lists):
            start, stop = read[at], len(impacts) - int(np.searchsorted(impacts[::-1], level))
            if stop > start:
                lower[docs[start:stop]] += impacts[start:stop]
                read[at] = stop
            if read[at] < len(impacts):
                bound = int(impacts[read[at]])
                unread += bound
                missing[docs[:read[at]]] -= bound
        least = max(1, int(np.partition(lower, n - k)[n - k]) if n > k else 1)
        reach = lower + missing + unread >= least
        if not unread or not (missing[reach] + unread).any():
            return lower, lower >= least


def _ranked(documents: pa.Table, questions: pa.Table, k: int, n_documents: int, n_terms: int) -> pa.Table:
    ids, sizes = documents.column("id").to_numpy(zero_copy_only=False), documents.column("n_terms").to_numpy()
    terms, at = _strings(documents)
    asked, asked_at = _strings(questions)
    vocabulary = asked.unique()
    place = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    used = place >= 0
    doc = np.repeat(np.arange(len(ids)), np.diff(at))[used]
    count = list_rows(documents, "counts")[0][used]
    length = 75 + 25 * sizes * n_documents // n_terms
    impact = 1_000_000_000 * count // (1000 * count + 12 * length[doc])
    order = np.lexsort((-impact, place[used]))
    doc, impact = doc[order], impact[order]
    bounds = np.searchsorted(place[used][order], np.arange(len(vocabulary) + 1))
    wanted = pc.index_in(asked, value_set=vocabulary).to_numpy()
    weights = list_rows(questions, "weights")[0]
    found = [(np.zeros(0, np.int64),) * 3]
    for row, question in enumerate(questions.column("id").to_pylist()):
        own = range(asked_at[row], asked_at[row + 1])
        lists = [(doc[a:b], impact[a:b] * weights[j]) for j in own for a, b in [bounds[wanted[j]:wanted[j] + 2]]]
        scores, best = resolved(lists, len(ids), k)
        best = np.flatnonzero(best)
        best = best[np.lexsort((ids[best], -scores[best]))][:k]
        found.append((np.full(len(best), question), ids[best], scores[best]))
    return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)], ["item_id", "doc_id", "score"])


def _strings(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """All terms of a table, one after the other, and the bounds of each row."""
    if not len(table):
        return pa.array([], pa.string()), np.zeros(1, np.int32)
    column = pa.concat_arrays(table.column("terms").chunks)
    ends = column.offsets.to_numpy()
    return column.flatten(), ends - ends[0]


def lexical_search(documents: DataFrame, questions: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each question best.

    ``documents`` needs ``doc_id`` and ``text``, ``questions`` ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters, digits and non-ASCII characters. Rare
    terms weigh more, repeated ones count with falling gain, and long documents are marked
    down. Scores are whole numbers, equal ones go to the smaller ``doc_id``, and only scores
    above 0 are returned. A null or empty text has no terms. Rows without an id are left
    out; a question that is repeated as a row counts once, and different texts of one
    ``item_id`` are asked together.
    """
    spark, root = documents.sparkSession, output_root(documents.sparkSession)
    asked = (term_counts(questions.where("item_id is not null").select("item_id", "text").distinct(), "item_id", "text")
             .select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
             .groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("repeats")))
    asked = replace_table(asked, root, "question_terms")
    counted = replace_table(term_counts(documents.where("doc_id is not null"), "doc_id", "text", _filter(asked)), root, "document_terms")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("holders") + 1)))
    weighted = (counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
                .join(asked, "term").withColumn("weight", weight * F.col("repeats")))
    entries = weighted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("entries"))
    questions = replace_table(entries.select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights")),
                              root, "questions")
    found = meet(counted, questions, DOCUMENTS_HELD, QUESTIONS_HELD,
                 lambda d, q: _ranked(d, q, k, n_documents, n_terms), "item_id long, doc_id long, score long")
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def lexical_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return lexical_search(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
