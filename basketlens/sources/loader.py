"""Load the delivered panel CSV files into typed tables.

Each file has a header, an unnamed leading index column and the table's
columns in the delivery order of ``CSV_ORDER``. Columns are bound by position,
the missing-value markers become NULL, every other field must parse as its
column's type, and the rows are appended to the target table.

A target table is a folder of loads. Every load writes its own sub-folder,
which Spark marks ``_SUCCESS`` when the write commits; readers take only
committed loads. A load that stopped half way is therefore invisible, and a load
id that has committed once is never written again, so re-running a stopped
multi-table load neither loses nor repeats a table.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.parsing import null_markers_to_null, parse_field
from basketlens.sources.schemas import CSV_ORDER, SCHEMAS
from basketlens.sources.store import attempt_path, committed_children

log = logging.getLogger(__name__)

PANEL_TABLES = ("households", "products", "trips", "purchases")
INDEX_COLUMN = "_index"
LOAD_PREFIX = "load-"


def raw_csv_schema(name: str) -> T.StructType:
    """All delivered columns as text, the index column first."""
    return T.StructType([T.StructField(INDEX_COLUMN, T.StringType())]
                        + [T.StructField(c, T.StringType()) for c in CSV_ORDER[name]])


def read_csv_text(spark: SparkSession, path: str, name: str,
                  multi_line: bool = False) -> DataFrame:
    """The CSV file or folder ``path`` of table ``name`` as text columns.

    The explicit schema binds columns by position and skips inference, so the
    file is read once. Quoted fields use doubled quotes. White space is kept.
    Without ``multi_line`` large files are split across tasks; set it only for
    files whose quoted fields hold line breaks.
    """
    return (spark.read.schema(raw_csv_schema(name))
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", str(multi_line).lower())
            .csv(path))


def parse_csv_rows(raw: DataFrame, name: str) -> DataFrame:
    """Typed rows in the stored column order; a malformed field fails the job."""
    schema = SCHEMAS[name]
    return raw.select(*(parse_field(null_markers_to_null(F.col(f.name)), f.name, f.dataType)
                        .alias(f.name) for f in schema.fields))


def read_panel_csv(spark: SparkSession, path: str, name: str,
                   multi_line: bool = False) -> DataFrame:
    """Parse a delivered CSV of table ``name`` into its typed columns."""
    return parse_csv_rows(read_csv_text(spark, path, name, multi_line), name)


def committed_loads(spark: SparkSession, table_path: str) -> dict[str, str]:
    """``load id -> folder`` of every committed load of the table at ``table_path``."""
    return committed_children(spark, table_path, LOAD_PREFIX)


def read_loaded_table(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """All committed loads of a target table as one DataFrame."""
    folders = sorted(committed_loads(spark, table_path).values())
    if not folders:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*folders)


@dataclass(frozen=True)
class LoadResult:
    table: str
    load_id: str
    rows_appended: int
    skipped: bool


def append_csv(spark: SparkSession, csv_path: str, name: str, table_path: str,
               load_id: str | None = None, multi_line: bool = False) -> LoadResult:
    """Append the rows of a delivered CSV to the target table at ``table_path``.

    The appended rows are counted from the written files' footers, so the CSV
    is read only once. When ``load_id`` has already committed into the
    table, nothing is written and ``skipped`` is set. Each attempt writes a
    fresh folder, so a failed attempt never touches a committed load.
    """
    load_id = load_id or uuid.uuid4().hex
    if "-" in load_id:
        raise ValueError("load ids may not contain '-'")
    if load_id in committed_loads(spark, table_path):
        log.info("%s: load %s already committed", name, load_id)
        return LoadResult(name, load_id, 0, True)
    target = attempt_path(table_path, LOAD_PREFIX, load_id)
    read_panel_csv(spark, csv_path, name, multi_line).write.mode("errorifexists").parquet(target)
    # a count over a bare Parquet scan is answered from the file footers
    n = spark.read.parquet(target).count()
    log.info("%s: appended %d rows in load %s", name, n, load_id)
    return LoadResult(name, load_id, n, False)


def load_tables(spark: SparkSession, csv_paths: dict[str, str], target_root: str,
                load_id: str, multi_line: bool = False) -> DataFrame:
    """Load several delivered CSVs, one commit per table, resumable by ``load_id``.

    Tables load in the order given. Running again with the same ``load_id``
    after a stop skips every table whose load committed and loads the others,
    so no table holds a file's rows twice. Returns ``table_name, n_rows``: the
    rows each target table holds at the end, counted from the Parquet footers.
    """
    results = [append_csv(spark, path, name, f"{target_root.rstrip('/')}/{name}", load_id,
                          multi_line) for name, path in csv_paths.items()]
    counts = None
    for result in results:
        table = read_loaded_table(spark, f"{target_root.rstrip('/')}/{result.table}", result.table)
        part = table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(result.table).alias("table_name"), "n_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
