"""Merge late and repeated trip deliveries into a one-row-per-trip table.

The table is kept by month of ``trip_date`` (trips without a date form a month
of their own), each month in one folder of Parquet files, and a small list names
the folder of every month. Late trips arrive weeks after their date, so a batch
touches a few recent months, and a merge rewrites only those:

1. the batch, cut to one row per trip id, is staged once;
2. months that hold an earlier row of one of its trips (a corrected trip whose
   date moved) are found from the id and date columns of the table, over the
   batch's range of ids only;
3. the touched months are written to new folders;
4. a new version of the list is committed, naming the new folders in place of
   the old ones.

Readers follow the newest committed list, and no step changes or deletes a file
that an earlier list names. A merge that stops anywhere before step 4 leaves the
table as it was; merging the same batch again yields the same rows. One merge
runs at a time. Folders that the current list no longer names can be removed by
a retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.quality import TRIP_COLUMNS, dedupe_trips
from basketlens.sources.schemas import TRIPS
from basketlens.sources.store import child_folders, read_latest, replace_table, write_version

MONTH = "trip_month"
UNDATED = "undated"
MONTH_LIST = "month string, folder string"


def _months(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Folder below ``root`` of each month; one entry per calendar month."""
    listed = read_latest(spark, root, name, schema=MONTH_LIST)
    return {} if listed is None else {r.month: r.folder for r in listed.collect()}


def _read_months(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], TRIPS)
    return spark.read.schema(TRIPS).parquet(*(f"{root}/{f}" for f in sorted(folders)))


def _month():
    return F.coalesce(F.date_format("trip_date", "yyyy-MM"), F.lit(UNDATED))


def _write_months(trips: DataFrame, root: str, folder: str) -> dict[str, str]:
    """Write ``trips`` by month; a month's rows are gathered into files of even size."""
    (trips.withColumn(MONTH, _month()).hint("rebalance", MONTH)
     .write.partitionBy(MONTH).parquet(f"{root}/{folder}"))
    return {child.removeprefix(f"{MONTH}="): f"{folder}/{child}"
            for child in child_folders(trips.sparkSession, f"{root}/{folder}")
            if child.startswith(f"{MONTH}=")}


def upsert_trips(spark: SparkSession, batch: DataFrame, root: str, name: str = "trips") -> None:
    """Merge ``batch`` into table ``name`` under ``root``."""
    root = root.rstrip("/")
    incoming = replace_table(dedupe_trips(batch), root, f"{name}_batches")
    arriving = incoming.groupBy(_month().alias("month")).agg(
        F.min("trip_id").alias("low"), F.max("trip_id").alias("high")).collect()
    if not arriving:
        return
    months = _months(spark, root, name)
    ids = incoming.select("trip_id")
    stored = _read_months(spark, root, list(months.values())).where(
        F.col("trip_id").between(min(r.low for r in arriving), max(r.high for r in arriving)))
    leaving = (stored.select("trip_id", _month().alias("month")).join(ids, "trip_id", "left_semi")
               .select("month").distinct().collect())
    touched = {r.month for r in arriving} | {r.month for r in leaving}
    kept = _read_months(spark, root, [f for m, f in months.items() if m in touched]) \
        .join(ids, "trip_id", "left_anti")
    written = _write_months(kept.select(*TRIP_COLUMNS).unionByName(incoming), root,
                            f"{name}_months/{uuid.uuid4().hex}")
    current = {m: f for m, f in months.items() if m not in touched} | written
    listed = F.array(*(F.struct(F.lit(m).alias("month"), F.lit(f).alias("folder"))
                       for m, f in sorted(current.items())))
    write_version(spark.range(1).select(F.inline(listed)), root, name)


def read_trips_table(spark: SparkSession, root: str, name: str = "trips") -> DataFrame:
    """The merged trips table (empty before the first merge)."""
    root = root.rstrip("/")
    return _read_months(spark, root, list(_months(spark, root, name).values()))
