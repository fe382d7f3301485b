"""The stored star schema: Parquet tables under one root folder.

Layout (all Parquet):

* ``dim_customer``, ``dim_supplier``, ``dim_store``, ``dim_date``,
  ``dim_product``: insert-only; each member also records ``load_batch``, the
  load that created it. New members are appended after an anti-join on the
  natural key, so appending the same members twice adds nothing.
* ``fact_sales``: partitioned by ``batch_id`` and ``year``. A load batch
  replaces its own ``batch_id`` folder as a whole, so a replayed batch leaves
  the table unchanged; ``year`` lets year-filtered reports prune files.
* ``rejects``: lines set aside by a batch (invalid quantity), by ``batch_id``.
* ``unmatched``: lines waiting for a product extract that has their product,
  by the ``batch_id`` that set them aside.
* ``feed_files``: every feed file that contributed facts, numbered in arrival
  order; fact ``sales_id`` values derive from it.
* ``load_log``: per batch counts of lines read, dropped, rejected, unmatched
  and loaded, and ``load_no``, the order in which batches were first loaded.
* ``sales_mart``: sales per store and month, by ``year`` and ``month``.
* ``product_versions``: every version of a product's master data, append-only.
* ``_staging``: per batch typed lines, written once and re-read by the steps
  of the load.
* ``_rewrites``: the new rows of a table whose stored files are being replaced,
  until that is done.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstar.config import ensure_checkpoint_dir
from tillstar.schemas import DIMENSION_KEYS, FEED_SCHEMA, MONEY_SUM, PRICE, REVENUE, STAR_TABLES

DIMENSIONS = ["dim_customer", "dim_supplier", "dim_store", "dim_date", "dim_product"]

_LOAD_BATCH = StructField("load_batch", StringType(), True)
_BATCH_ID = StructField("batch_id", StringType(), True)

STORAGE_SCHEMAS: dict[str, StructType] = {
    **{name: StructType([*STAR_TABLES[name].fields, _LOAD_BATCH]) for name in DIMENSIONS},
    "fact_sales": StructType([*STAR_TABLES["fact_sales"].fields, _BATCH_ID, StructField("year", IntegerType(), True)]),
    "rejects": StructType([*FEED_SCHEMA.fields, StructField("reason", StringType(), True), _BATCH_ID]),
    "unmatched": StructType([*FEED_SCHEMA.fields, _BATCH_ID]),
    "feed_files": StructType(
        [
            StructField("feed_file", StringType(), False),
            StructField("received_at", TimestampType(), False),
            StructField("file_seq", LongType(), False),
            _LOAD_BATCH,
        ]
    ),
    "load_log": StructType(
        [
            StructField("lines_read", LongType(), True),
            StructField("unique_lines", LongType(), True),
            StructField("rejected_lines", LongType(), True),
            StructField("unmatched_lines", LongType(), True),
            StructField("matched_lines", LongType(), True),
            StructField("already_loaded_lines", LongType(), True),
            StructField("load_no", LongType(), True),
            _BATCH_ID,
        ]
    ),
    "sales_mart": StructType(
        [
            StructField("store_id", IntegerType(), False),
            StructField("facts", LongType(), False),
            StructField("quantity", LongType(), False),
            StructField("revenue", MONEY_SUM, False),
            StructField("revenue_before", MONEY_SUM, True),
            StructField("new_facts", LongType(), False),
            StructField("refreshed_by", StringType(), True),
            StructField("year", IntegerType(), True),
            StructField("month", IntegerType(), True),
        ]
    ),
    "product_versions": StructType(
        [
            StructField("product_id", StringType(), False),
            StructField("product_category", StringType(), True),
            StructField("price", PRICE, True),
            StructField("supplier_id", IntegerType(), True),
            StructField("supplier_name", StringType(), True),
            StructField("store_id", IntegerType(), True),
            StructField("store_name", StringType(), True),
            StructField("valid_from", TimestampType(), True),
        ]
    ),
    "_staging": StructType(
        [
            *FEED_SCHEMA.fields,
            StructField("pair_lines", LongType(), True),
            StructField("quantity_value", IntegerType(), True),
            StructField("product_category", StringType(), True),
            StructField("price", PRICE, True),
            StructField("supplier_id", IntegerType(), True),
            StructField("supplier_name", StringType(), True),
            StructField("store_id", IntegerType(), True),
            StructField("store_name", StringType(), True),
            StructField("full_date", DateType(), True),
            StructField("date_fallback", BooleanType(), True),
            StructField("revenue", REVENUE, True),
            _BATCH_ID,
            StructField("status", StringType(), True),
        ]
    ),
}

PARTITIONS = {
    "fact_sales": ["batch_id", "year"],
    "rejects": ["batch_id"],
    "unmatched": ["batch_id"],
    "sales_mart": ["year", "month"],
    "load_log": ["batch_id"],
    "_staging": ["batch_id", "status"],
}


class Warehouse:
    """A star-schema warehouse stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.path(table)}/batch_id={quote(batch_id)}"

    def ensure_checkpoint_dir(self) -> str:
        """The session's checkpoint folder, or one inside this warehouse when the session has none."""
        return ensure_checkpoint_dir(self.spark, f"{self.root}/_checkpoints")

    def exists(self, table: str) -> bool:
        return self.read_or_none(table) is not None

    def read(self, table: str) -> DataFrame:
        """The stored table with its storage columns; empty when it does not exist yet."""
        found = self.read_or_none(table)
        return self.spark.createDataFrame([], STORAGE_SCHEMAS[table]) if found is None else found

    def read_or_none(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(STORAGE_SCHEMAS[table]).parquet(self.path(table))
        except AnalysisException:
            return None

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """What the stored table holds of one load batch; the folders of other batches are not listed."""
        reader = self.spark.read.schema(STORAGE_SCHEMAS[table]).option("basePath", self.path(table))
        try:
            return reader.parquet(self.batch_path(table, batch_id))
        except AnalysisException:
            return self.spark.createDataFrame([], STORAGE_SCHEMAS[table])

    def table(self, name: str) -> DataFrame:
        """A star table with exactly its declared columns."""
        return self.read(name).select(*STAR_TABLES[name].fieldNames())

    def _empty(self, name: str) -> None:
        empty = self.spark.createDataFrame([], STORAGE_SCHEMAS[name])
        # Static, so that the partitions it writes no rows to go as well.
        writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*PARTITIONS.get(name, [])).parquet(self.path(name))

    def create_star_schema(self, reset: bool = False) -> None:
        """Create the six tables empty, as far as they are absent.

        With ``reset`` nothing of earlier loads remains: all tables of the
        warehouse are emptied, set-aside lines and load records included.
        """
        for name in STORAGE_SCHEMAS:
            if (reset and self.exists(name)) or (name in STAR_TABLES and not self.exists(name)):
                self._empty(name)

    def append(self, table: str, df: DataFrame) -> None:
        df.select(*STORAGE_SCHEMAS[table].fieldNames()).write.mode("append").parquet(self.path(table))

    def replace_batch(self, table: str, batch_id: str, df: DataFrame) -> None:
        """Make ``df`` all that ``table`` holds of one load batch, whatever it held before."""
        columns = [c for c in STORAGE_SCHEMAS[table].fieldNames() if c != "batch_id"]
        (
            df.select(*columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*[c for c in PARTITIONS[table] if c != "batch_id"])
            .parquet(self.batch_path(table, batch_id))
        )

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Write ``df``, replacing only the partitions that it has rows for."""
        (
            df.select(*STORAGE_SCHEMAS[table].fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS.get(table, []))
            .parquet(self.path(table))
        )

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for (a table without partitions as a whole).

        ``df`` may read what it replaces: its rows are first written beside the
        table. A stop while the table's own files are replaced loses nothing,
        as ``finish_rewrite`` goes on from that copy.
        """
        df.select(*STORAGE_SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(self.path(f"_rewrites/{table}"))
        self._set_pending([table])
        self.finish_rewrite()

    def _set_pending(self, tables: list[str]) -> None:
        rows = self.spark.createDataFrame([(t,) for t in tables], "table_name string")
        rows.write.mode("overwrite").parquet(self.path("_rewrites/pending"))

    def finish_rewrite(self) -> None:
        """Complete a rewrite that was stopped after its copy was whole; otherwise do nothing."""
        try:
            pending = self.spark.read.schema("table_name string").parquet(self.path("_rewrites/pending")).collect()
        except AnalysisException:
            return
        for (table,) in pending:
            copy, schema = self.path(f"_rewrites/{table}"), STORAGE_SCHEMAS[table]
            self.replace_partitions(table, self.spark.read.schema(schema).parquet(copy))
            self._set_pending([])
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(copy)

    def load_number(self, batch_id: str) -> int:
        """The place of a batch in the order of first loads; the next free one for a new batch."""
        log = self.read("load_log").agg(
            F.max(F.when(F.col("batch_id") == batch_id, F.col("load_no"))).alias("own"), F.max("load_no").alias("last")
        )
        own, last = log.first()
        return own if own is not None else (last or 0) + 1

    def row_counts(self) -> DataFrame:
        """One row per star table: its name and the rows it holds (one job; Parquet footers answer the counts)."""
        out = None
        for name in STAR_TABLES:
            counted = self.read(name).agg(F.lit(name).alias("table_name"), F.count("*").cast("bigint").alias("row_count"))
            out = counted if out is None else out.unionByName(counted)
        return out

    def dimension_keys(self) -> DataFrame:
        """Natural-to-surrogate key map of every dimension; a missing table adds no rows."""
        parts = []
        for dimension, (table, natural, key) in DIMENSION_KEYS.items():
            df = self.read_or_none(table)
            if df is None:
                continue
            if natural == "full_date":
                text = F.date_format(F.col(natural), "yyyy-MM-dd")
            else:
                text = F.col(natural).cast("string")
            parts.append(
                df.select(
                    F.lit(dimension).alias("dimension"),
                    text.alias("natural_key"),
                    F.col(key).cast("bigint").alias("surrogate_key"),
                )
            )
        if not parts:
            return self.spark.createDataFrame([], "dimension string, natural_key string, surrogate_key bigint")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

