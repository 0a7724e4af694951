"""Packing tokenized documents into sequences of fixed length by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What remains
is packed, longest first, each piece into the tightest open window that holds
it, found in a segment tree over remaining capacities. Every task packs the
documents of its own input split, so nothing is shuffled; it holds one block of
remainders at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tokens of remainders that a task gathers before it packs them.
BLOCK_TOKENS = 8 << 20
#: Free room that is worth cutting a document for.
LEAST_CUT = 16
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open windows by remaining capacity: a segment tree finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        at = room + self.leaves
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the least room of ``length`` or more."""
        at = length + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.count[at] -= 1
            at >>= 1
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of item numbers; every length is between 1 and ``capacity``."""
    tree, windows = OpenWindows(capacity), []
    for item in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        found = tree.take(lengths[item])
        if found is None:
            found = capacity, len(windows)
            windows.append([])
        room, window = found
        windows[window].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], window)
    return windows


def packed(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (item, start, length), with hardly any padding.

    After best-fit decreasing, the emptiest windows are cut up to fill larger
    gaps of the others. The last window is cut into sequences whose lengths are
    powers of two, which need no padding.
    """
    windows = [[(k, 0, lengths[k]) for k in w] for w in best_fit_decreasing(lengths, capacity)]
    fill = lambda w: sum(x[2] for x in w)
    full = [w for w in windows if capacity - fill(w) < LEAST_CUT]
    rest = sorted((w for w in windows if capacity - fill(w) >= LEAST_CUT), key=fill)
    while len(rest) > 1:
        target = rest.pop()
        room = capacity - fill(target)
        while room and rest:
            item, start, length = rest[0].pop()
            used = min(room, length)
            target.append((item, start + length - used, used))
            room -= used
            if length > used:
                rest[0].append((item, start, length - used))
            if not rest[0]:
                rest.pop(0)
        (full if rest or room < LEAST_CUT else rest).append(target)
    for window in rest:
        left = fill(window)
        while left:
            size = 1 << (left.bit_length() - 1)
            left, room, part = left - size, size, []
            while room:
                item, start, length = window.pop()
                used = min(room, length)
                part.append((item, start, used))
                room -= used
                if length > used:
                    window.append((item, start + used, length - used))
            full.append(part)
    return full


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The vocabulary of a tokenizer file, with its added tokens such as an end mark."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    # The file writes each byte as one printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(SparkFiles.get(tokenizer))
    sequence = TaskContext.get().partitionId() << 36
    rows: list[tuple] = []
    remainders: list[tuple] = []

    def flush(kept: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*kept)) or [[] for _ in range(7)]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def settled() -> list[tuple]:
        nonlocal sequence
        done = []
        for window in packed([len(x[2]) for x in remainders], capacity):
            offset = 0
            for item, start, length in window:
                doc_id, first, ids, total = remainders[item]
                done.append((doc_id, first + start, length, ids[start:start + length].tobytes(), total,
                             sequence, offset))
                offset += length
            sequence += 1
        remainders.clear()
        return done

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
            whole = len(ids) // capacity * capacity
            for start in range(0, whole, capacity):
                rows.append((doc_id, start, capacity, ids[start:start + capacity].tobytes(), len(ids),
                             sequence, 0))
                sequence += 1
            if whole < len(ids):
                remainders.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                held += len(ids) - whole
            if len(rows) >= 4096:
                yield flush(rows)
                rows.clear()
            if held >= BLOCK_TOKENS:
                yield flush(settled())
                held = 0
    rows += settled()
    yield flush(rows)


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library
    (JSON) that the driver can read; Spark sends it to the executors. An added
    token that a text spells out, such as ``<|endoftext|>``, gets its own id, as
    that library gives it. A document is its tokens and ``end_id``; a null or
    empty text is ``end_id`` alone.
    Returns a row for each piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in its sequence. Each token
    lies in exactly one piece and pieces follow each other without gaps. Rows
    with equal ``doc_id`` are packed each on its own.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rsplit("/", 1)[-1]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda b: _pieces(b, name, capacity, end_id), PIECES))


def packing_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids.

    ``tokenizers`` is the folder of the vocabulary; by default TOKENIZER_DIR names it.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_sequences(docs, f"{tokenizers}/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
