"""Incremental ingestion of the sales fact and streaming monthly revenue.

The raw fact is read as a Structured Streaming file source in load order.

* Rows lacking a key are dropped.
* A streaming aggregation by order_id keeps, in the checkpointed state store,
  the order's earliest load (ingested_at, then stored position) and the batch
  times it was first and last seen.  Only orders first seen in the current
  micro-batch are accepted; later loads of an order are dropped, so a kept row
  is never replaced.  Each batch only looks up its own keys in the state,
  whatever the size of the table.
* ``foreachBatch`` derives the clean fact's columns, writes the accepted rows
  into the table folder ``batch_id=<n>`` (replacing that folder only) and a new
  snapshot of the monthly totals, ``batch_id=<n>``, from the previous snapshot
  plus this batch.

If a run stops after a batch's state was saved but before the batch was marked
done, Spark reruns that batch from the previous state version with the same
input, and the writes keyed by batch id replace what the first attempt wrote:
no loss, no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators import clean
from salesmart.sources.tables import FACT_SALES, FILE_COL, ROW_COL

BATCH = "batch_id"
FACT_COLUMNS = [*FACT_SALES.fieldNames(), *clean.FACT_DERIVED]


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingestion keeps its table, monthly snapshots and stream checkpoint."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_sales"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly_revenue"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def earliest_per_order(rows: DataFrame) -> DataFrame:
    """Rows with all keys, one per order_id: earliest ingested_at, then stored position."""
    keyed = clean.drop_null_keys(rows)
    w = Window.partitionBy("order_id").orderBy(
        F.col("ingested_at").asc_nulls_last(), F.col(FILE_COL).asc_nulls_last(), F.col(ROW_COL).asc_nulls_last()
    )
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


_MISSING_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first batch was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in _MISSING_TABLE:
            return None
        raise


def accept(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Clean fact rows for the orders in ``candidates`` not yet in ``existing`` (a batch merge)."""
    first = earliest_per_order(candidates)
    if existing is not None:
        first = first.join(existing.select("order_id"), "order_id", "left_anti")
    return clean.derive_fact_columns(first.select(*FACT_SALES.fieldNames())).select(*FACT_COLUMNS)


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Orders and revenue per order month; revenue NULL when every amount is NULL."""
    return (
        rows.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
            F.count("total_amount").alias("_amounts"),
        )
    )


def merge_monthly(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's monthly totals to the previous snapshot (one row per month)."""
    if previous is None:
        return batch
    both = previous.select("month_start", "orders", "revenue", "_amounts").unionByName(batch)
    return both.groupBy("month_start").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("_amounts").alias("_amounts"),
    )


def fact_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The raw fact files of ``source_dir`` as a stream, oldest first, with stored positions."""
    reader = spark.readStream.schema(FACT_SALES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    return stream.select(
        *FACT_SALES.fieldNames(),
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def first_loads(stream: DataFrame) -> DataFrame:
    """Per order_id: its earliest load so far and the batch times it was first and last seen.

    A streaming aggregation kept in the state store; run in update mode it emits
    the orders a micro-batch touched.  ``current_timestamp()`` is the micro-batch's
    own timestamp, recorded in the checkpoint, so ``_first_seen == _last_seen``
    marks the orders whose first load arrived in this batch.
    """
    keyed = stream.dropna(subset=list(clean.FACT_KEYS)).withColumn("_seen", F.current_timestamp())
    load_order = F.struct(F.col("ingested_at"), F.col(FILE_COL), F.col(ROW_COL))
    row = F.struct(*[F.col(c) for c in FACT_SALES.fieldNames()])
    return keyed.groupBy("order_id").agg(
        F.min_by(row, load_order).alias("_row"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def new_in_batch(updates: DataFrame) -> DataFrame:
    """The raw rows of orders whose first load arrived in this micro-batch."""
    return updates.where(F.col("_first_seen") == F.col("_last_seen")).select("_row.*")


def write_batch(spark: SparkSession, paths: IngestPaths, accepted: DataFrame, batch_id: int) -> int:
    """Write one batch of accepted raw rows as clean fact rows and a new monthly snapshot."""
    out_dir = f"{paths.fact}/{BATCH}={batch_id}"
    clean.derive_fact_columns(accepted.select(*FACT_SALES.fieldNames())).select(*FACT_COLUMNS).write.mode(
        "overwrite"
    ).parquet(out_dir)
    inserted = spark.read.parquet(out_dir)
    snapshots = _stored(spark, paths.monthly)
    previous = None
    if snapshots is not None:
        earlier = snapshots.where(F.col(BATCH) < batch_id)
        latest = earlier.agg(F.max(BATCH)).scalar()
        previous = earlier.where(F.col(BATCH) == latest).drop(BATCH)
    merged = merge_monthly(previous, monthly_totals(inserted))
    merged.write.mode("overwrite").parquet(f"{paths.monthly}/{BATCH}={batch_id}")
    return inserted.count()


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    paths: IngestPaths,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from its checkpoint) the ingestion stream."""
    updates = first_loads(fact_stream(spark, source_dir, file_glob, files_per_batch))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(spark, paths, new_in_batch(df), bid))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The ingested clean fact: every committed batch folder."""
    return spark.read.parquet(paths.fact).select(*FACT_COLUMNS)


def read_monthly(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The newest monthly snapshot."""
    snaps = spark.read.parquet(paths.monthly)
    latest = snaps.agg(F.max(BATCH)).scalar()
    return (
        snaps.where(F.col(BATCH) == latest)
        .select(
            "month_start",
            F.col("orders").cast("bigint").alias("orders"),
            F.when(F.col("_amounts") > 0, F.col("revenue")).cast("decimal(38,2)").alias("revenue"),
        )
        .orderBy("month_start")
    )
