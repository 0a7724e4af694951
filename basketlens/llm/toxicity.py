"""Toxicity from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, hashed into a table of embeddings
that is trained together with the softmax, so misspelt and unseen words share
the vectors of their parts. The average is taken over short windows of words and
a document scores as its worst window: one insult counts the same in a long
text as in a short one.

Training picks the windows itself: a toxic document stands for its currently
worst windows, a clean one for its worst and some random others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.hashed_words import mixed, ngram_hashes, text_chunks, word_hashes

#: Labelled documents of either class that the model is fitted on at most.
TRAINING_ROWS = 2500
#: Bytes of training text whose n-grams are held at once.
TRAINING_BYTES = 1 << 20
BUCKETS = 1 << 18
GRAM_SIZES = (3, 4, 5)
WINDOW = 3
DIMENSIONS = 8


def word_grams(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all character n-grams, the word of each, and where texts begin among the words."""
    buckets, words, bounds = [], [], None
    for size in GRAM_SIZES:
        grams, owner, bounds = ngram_hashes(raw, at, size)
        buckets.append((mixed(grams + np.uint64(size)) & np.uint64(BUCKETS - 1)).astype(np.int32))
        words.append(owner)
    return np.concatenate(buckets), np.concatenate(words), bounds


def _worst_windows(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest mean of WINDOW words in a row of each text, and its first word (-1: no words)."""
    best, where = np.full(len(bounds) - 1, -np.inf), np.full(len(bounds) - 1, -1)
    sizes = np.diff(bounds)
    total = np.insert(np.cumsum(values), 0, 0.0)
    first = np.arange(len(values))
    end = np.minimum(first + WINDOW, np.repeat(bounds[1:], sizes))
    means = (total[end] - total[first]) / WINDOW
    filled = np.flatnonzero(sizes)
    if len(filled):
        best[filled] = np.maximum.reduceat(means, bounds[:-1][filled])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        hit = np.flatnonzero(means == best[owner])
        where[owner[hit][::-1]] = hit[::-1]
    return best, where


@dataclass(frozen=True)
class ToxicityModel:
    """The softmax weight of every n-gram bucket (its embedding times the weights) and the bias."""

    weights: np.ndarray
    bias: float

    def word_scores(self, buckets: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(words, self.weights[buckets], minlength=n)
        return total / np.maximum(np.bincount(words, minlength=n), 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic; one without words scores as its bias alone."""
        out = np.zeros(len(texts))
        for first, raw, at in text_chunks(texts):
            buckets, words, bounds = word_grams(raw, at)
            best, _ = _worst_windows(self.word_scores(buckets, words, int(bounds[-1])), bounds)
            out[first:first + len(best)] = np.where(np.isfinite(best), best, 0.0)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -500, 500)))


def fit_toxicity(texts: list[str], labels: np.ndarray, rounds: int = 6, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly with Adagrad on windows of the given documents."""
    labels = np.asarray(labels, bool)
    if not len(texts) or labels.all() or not labels.any():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(texts) and labels.all() else -4.0)
    # Each distinct word keeps its n-grams once; texts are rows of word numbers.
    known, tokens, bounds = np.zeros(0, np.uint64), [], [0]
    buckets, sizes = [], []
    for _, raw, at in text_chunks(pa.array(texts, pa.string()), TRAINING_BYTES):
        hashes, own = word_hashes(raw, at)
        names, first = np.unique(hashes, return_index=True)
        new = ~np.isin(names, known)
        grams, words, _ = word_grams(raw, at)
        fresh = np.zeros(len(hashes), bool)
        fresh[first[new]] = True
        grams, words = grams[fresh[words]], words[fresh[words]]
        order = np.argsort(words, kind="stable")
        buckets.append(grams[order])
        sizes.append(np.bincount(words, minlength=len(hashes))[fresh])
        known = np.concatenate([known, hashes[fresh]])
        tokens.append(hashes)
        bounds.extend((own[1:] + bounds[-1]).tolist())
    buckets, sizes, bounds = np.concatenate(buckets), np.concatenate(sizes), np.array(bounds)
    order = np.argsort(known)
    tokens = order[np.searchsorted(known[order], np.concatenate(tokens))].astype(np.int32)
    grams = np.insert(np.cumsum(sizes), 0, 0)
    words = np.repeat(np.arange(len(known)), sizes)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))

    # N-grams of words that favour toxic documents give the first windows.
    held = np.unique(owner * len(known) + tokens)
    in_toxic = labels[held // max(1, len(known))]
    toxic, clean = (np.bincount(buckets, np.bincount(held[side] % max(1, len(known)), minlength=len(known))[words], BUCKETS)
                    for side in (in_toxic, ~in_toxic))
    model = ToxicityModel(np.log((toxic + 0.1) / labels.sum()) - np.log((clean + 0.1) / (~labels).sum()), 0.0)
    model.weights[toxic + clean < 3] = 0

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2))
    bias, steps, step = np.zeros(2), np.full((BUCKETS, 1), 1e-2), np.full(softmax.shape, 1e-2)
    filled = np.flatnonzero(np.diff(bounds))
    for _ in range(rounds):
        _, worst = _worst_windows(model.word_scores(buckets, words, len(known))[tokens], bounds)
        calm = filled[~labels[filled]]
        others = bounds[:-1][calm] + (random.random((5, len(calm))) * np.diff(bounds)[calm]).astype(np.int64)
        first = np.concatenate([np.repeat(worst[filled], 2), others.ravel()])
        target = np.concatenate([np.repeat(labels[filled], 2), np.zeros(others.size, bool)])
        last = np.minimum(first + WINDOW, bounds[1:][owner[first]])
        for batch in np.array_split(random.permutation(len(first)), max(1, len(first) // 256)):
            own = first[batch][:, None] + np.arange(WINDOW)
            row, at = np.nonzero(own < last[batch][:, None])
            word = tokens[own[row, at]]
            held = sizes[word]
            place = np.repeat(grams[word] - np.insert(np.cumsum(held)[:-1], 0, 0), held) + np.arange(held.sum())
            item, part = np.repeat(row, held), np.repeat(1 / (WINDOW * np.maximum(held, 1)), held)
            bag = buckets[place]
            mean = np.zeros((len(batch), DIMENSIONS))
            np.add.at(mean, item, vectors[bag] * part[:, None])
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(batch)), target[batch].astype(int)] -= 1
            back = chance @ softmax.T
            slope = mean.T @ chance
            step += slope ** 2
            softmax -= 0.2 * slope / np.sqrt(step)
            bias -= 0.02 * chance.mean(axis=0)
            change = back[item] * part[:, None]
            np.add.at(steps, bag, (change ** 2).mean(axis=1, keepdims=True))
            np.add.at(vectors, bag, -0.5 * change / np.sqrt(steps[bag]))
        direction = softmax[:, 1] - softmax[:, 0]
        seen = (toxic + clean) > 0
        model = ToxicityModel(np.where(seen, vectors @ direction, 0.0), float(bias[1] - bias[0]))
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                    training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document for toxicity.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (1
    or 0, anything else ignored); further columns are ignored. Rows whose CRC-32
    of ``doc_id`` is divisible by 5 are held out of fitting. The model is fitted
    on up to ``training_rows`` labelled documents of either class, those with the
    smallest hashes. Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 if the score reaches ``threshold``) for each row of ``docs``.
    Null texts count as empty.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        held_out.alias("held_out"))
    marked = (labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
              .where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("place", F.xxhash64("doc_id")))
    chosen = [marked.where(F.col("toxic") == k).orderBy("place", "doc_id").limit(training_rows) for k in (0, 1)]
    sample = (texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"], na_position="first"))
    model = fit_toxicity(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.scores(batch.column(1))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(score),
                                   pa.array((score >= threshold).astype(np.int32))],
                                  ["doc_id", "held_out", "score", "predicted"])

    return texts.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out part."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
