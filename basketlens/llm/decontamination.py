"""Finding benchmark passages in documents by spaced seeds.

A seed is the hash of some words of a window, at the fixed places of a mask; the
words between may differ. Three masks together find nearly every passage of 15
words of which four were replaced. Seeds of all benchmark windows are joined with
those of all document windows. Each hit gives an alignment of an item with a
document. Along it, all words of the two are compared, and an overlap counts
once enough of them agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import output_root
from basketlens.sources.store import replace_table

#: Words of a window.
SPAN = 9
#: Places of a window that each mask compares.
MASKS = ((0, 1, 2, 4, 5), (0, 3, 4, 5, 6), (0, 1, 2, 6, 8))
#: Words of a window that must agree along an alignment; any others may differ.
LEAST_AGREEING = 5
#: Items of fewer words match nothing, as such phrases occur by chance.
SHORTEST = 6
#: Benchmark seeds that are sent to every executor at most (about 50 MB); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000
#: Alignments that are sent to every executor at most (about 50 MB), so that texts stay in place; more are joined by a shuffle.
BROADCAST_ALIGNMENTS = 1_000_000

_APART = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def plain_words(text: Column) -> Column:
    """Words of a text in lower case, cut at white space and ASCII punctuation."""
    cleaned = F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _APART, " " * len(_APART))
    return F.array_remove(F.split(cleaned, " "), "")


def _hashed_words(text: Column) -> Column:
    return F.transform(plain_words(text), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, masks: dict[int, tuple[int, ...]], *keys: str) -> DataFrame:
    """One row for each window and mask of ``words``: the keys, where the window begins and its hash."""
    places = F.expr(f"if(size(words) >= {SHORTEST}, sequence(0, size(words) - {SHORTEST}), cast(array() as array<int>))")
    seeds = ", ".join(f"if(place + {mask[-1]} < size(words), xxhash64({m}, {', '.join(f'get(words, place + {k})' for k in mask)}), null)"
                      for m, mask in masks.items())
    return (rows.select(*keys, "words", F.explode(places).alias("place"))
            .select(*keys, "place", F.explode(F.expr(f"array({seeds})")).alias("seed")).where("seed is not null"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 10) -> DataFrame:
    """Documents that hold a passage of a benchmark item, words replaced here and there included.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``n_words`` (words
    of the item that agree with the document, ``least_words`` at least),
    ``first_word`` and ``last_word`` (where they lie in the document, from 0), the
    best alignment of each pair. Documents without such a passage aren't returned.
    Words count where five of nine in a row agree, so chance agreements far from
    the passage don't. Items of fewer than ``least_words`` words must occur word for
    word; those of fewer than six, null or empty texts and null ids match nothing.
    """
    items = benchmark.where("item_id is not null").select("item_id", _hashed_words(F.col("text")).alias("item_words"))
    masks = dict(enumerate(MASKS))
    sized = items.select("item_id", F.col("item_words").alias("words"), F.size("item_words").alias("item_size"))
    wanted = _seeds(sized, masks, "item_id", "item_size").withColumnRenamed("place", "item_place").distinct()
    if wanted.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    known = docs.where("doc_id is not null").select("doc_id", "text")
    hits = (_seeds(known.select("doc_id", _hashed_words(F.col("text")).alias("words")), masks, "doc_id").join(wanted, "seed")
            .select("doc_id", F.struct("item_id", "item_size", (F.col("place") - F.col("item_place")).alias("shift")).alias("hit"))
            .groupBy("doc_id").agg(F.collect_set("hit").alias("hits")))
    hits = replace_table(hits, output_root(docs.sparkSession), "passage_alignments")
    if (hits.agg(F.sum(F.size("hits"))).first()[0] or 0) <= BROADCAST_ALIGNMENTS:
        hits = F.broadcast(hits)
    # Only the stretch of the document that lies along the item goes on from here.
    aligned = (known.join(hits, "doc_id").select("doc_id", _hashed_words(F.col("text")).alias("words"), "hits")
               .select("doc_id", "words", F.inline("hits"))
               .select("doc_id", "item_id", "shift", F.expr(
                   "slice(words, greatest(shift, 0) + 1, item_size + least(shift, 0))").alias("part")))
    agree = "transform(part, (w, i) -> w <=> get(item_words, i + greatest(-shift, 0)))"
    dense = (f"filter(sequence(0, size(agree) - {SPAN}), "
             f"i -> size(filter(slice(agree, i + 1, {SPAN}), x -> x)) >= {LEAST_AGREEING})")
    places = (f"case when size(item_words) < {least_words} then if(size(agree) = size(item_words) and forall(agree, x -> x), "
              f"sequence(0, size(agree) - 1), cast(array() as array<int>)) when size(agree) < {SPAN} then cast(array() as array<int>) "
              f"else array_distinct(flatten(transform({dense}, i -> filter(sequence(i, i + {SPAN - 1}), k -> agree[k])))) end")
    found = (aligned.join(items, "item_id").select("doc_id", "item_id", "shift", "item_words", F.expr(agree).alias("agree"))
             .select("doc_id", "item_id", "shift", F.size("item_words").alias("item_size"), F.expr(places).alias("places"))
             .where(F.size("places") >= F.least(F.lit(least_words), F.greatest("item_size", F.lit(SHORTEST))))
             .select("doc_id", "item_id", F.size("places").alias("n_words"),
                     *[(low_or_high("places") + F.greatest("shift", F.lit(0))).alias(name)
                       for name, low_or_high in (("first_word", F.array_min), ("last_word", F.array_max))]))
    best = F.max_by(F.struct("n_words", "first_word", "last_word"), F.struct("n_words", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def benchmark_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a passage of the benchmark."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
