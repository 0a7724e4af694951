"""Exactly-once outputs for streaming queries.

``ChangeLog`` is a ``foreachBatch`` sink for aggregations in update mode: every
micro-batch appends the new full values of the keys it changed, tagged with the
batch id, in a folder of its own. A batch that Spark replays after a failure
finds its folder committed and writes nothing, and readers take the newest
value of each key, so the table never counts a batch twice. Writing only the
changed keys keeps each micro-batch's write proportional to its input, not to
the size of the result; periodic snapshots keep reads proportional to the
number of keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.merge import latest_per_key
from basketlens.sources.store import child_folders, committed_attempt

BATCH_PREFIX = "batch-"
SNAPSHOT_PREFIX = "snapshot-"
VERSION = "_batch"


class ChangeLog:
    """``foreachBatch`` function appending each micro-batch's changed rows to ``path``.

    With ``keys`` and ``compact_every`` set, every ``compact_every``-th batch
    also folds the log into a snapshot (see ``compact_change_log``), so reads
    stay proportional to the number of keys rather than to the stream's age.
    """

    def __init__(self, path: str, keys: list[str] | None = None, compact_every: int = 0):
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        folder = _part_folder(self.path, BATCH_PREFIX, batch_id)
        if committed_attempt(spark, folder) is None:
            (changed.withColumn(VERSION, F.lit(batch_id).cast("long"))
             .write.parquet(f"{folder}/{uuid.uuid4().hex}"))
        if self.keys and self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact_change_log(spark, self.path, self.keys)


def _part_folder(path: str, prefix: str, batch_id: int) -> str:
    return f"{path}/{prefix}{batch_id:012d}"


def _live_folders(spark: SparkSession, path: str) -> tuple[str | None, dict[int, str]]:
    """The newest committed snapshot, and the committed batches after it by batch id.

    Batches that the snapshot covers are told by their names and not opened.
    """
    path = path.rstrip("/")
    names = child_folders(spark, path)
    snapshot, covered = None, -1
    for name in reversed([n for n in names if n.startswith(SNAPSHOT_PREFIX)]):
        snapshot = committed_attempt(spark, f"{path}/{name}")
        if snapshot:
            covered = int(name.removeprefix(SNAPSHOT_PREFIX))
            break
    later = [int(n.removeprefix(BATCH_PREFIX)) for n in names if n.startswith(BATCH_PREFIX)]
    attempts = {i: committed_attempt(spark, _part_folder(path, BATCH_PREFIX, i))
                for i in later if i > covered}
    return snapshot, {i: folder for i, folder in attempts.items() if folder}


def read_change_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The committed rows still needed: the newest snapshot and later batches."""
    snapshot, batches = _live_folders(spark, path)
    folders = ([snapshot] if snapshot else []) + list(batches.values())
    return spark.read.parquet(*folders) if folders else None


def current_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The newest row of each key in a change log."""
    changes = read_change_log(spark, path)
    return None if changes is None else latest_per_key(changes, keys, VERSION)


def compact_change_log(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Write the current value of every key as a snapshot named after the last batch.

    Readers then start from the snapshot and skip the batches it covers. The
    snapshot is an ordinary committed write, so a compaction that stops half
    way is ignored and the log reads as before. Covered batch folders are left
    in place for the operator's retention policy.
    """
    _, batches = _live_folders(spark, path)
    if not batches:
        return
    last = max(batches)
    current = current_values(spark, path, keys)
    (current.withColumn(VERSION, F.lit(last).cast("long"))
     .write.parquet(f"{_part_folder(path.rstrip('/'), SNAPSHOT_PREFIX, last)}/{uuid.uuid4().hex}"))
