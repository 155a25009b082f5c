"""Incremental jobs: streaming ingestion, streaming monthly revenue, merge by order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import scratch_path
from salesmart.sources.tables import read_table
from salesmart.streaming import ingest, merge


def run_ingest(
    spark: SparkSession, source: str, target_root: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> ingest.IngestPaths:
    """Read every available fact file of ``source`` as a stream into ``target_root``.

    A backlog is read in one batch, so the earliest load wins whatever the files' order;
    ``files_per_batch`` cuts it up for files that are in load order.

    Resumes from the checkpoint under ``target_root`` when one exists.
    """
    paths = ingest.IngestPaths(target_root)
    query = ingest.start_ingest(spark, source, paths, file_glob, files_per_batch)
    query.awaitTermination()
    return paths


def incremental_fact_ingest(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """The clean fact kept current by streaming the raw fact in load order."""
    paths = run_ingest(spark, f"{root}/fact_sales.parque[t]", target_root or scratch_path(spark, "ingest"))
    return ingest.read_clean_table(spark, paths)


def streaming_monthly_revenue(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Orders and revenue per order month, kept current by the ingestion stream."""
    paths = run_ingest(spark, f"{root}/fact_sales.parque[t]", target_root or scratch_path(spark, "ingest"))
    return ingest.read_monthly(spark, paths)


def fact_merge_by_order(
    spark: SparkSession, root: str, t: str | dt.datetime = "2024-01-01 00:00:00", target_root: str | None = None
) -> DataFrame:
    """Load the rows ingested before ``t``, then merge the later rows in by order_id."""
    paths = ingest.IngestPaths(target_root or scratch_path(spark, "merge"))
    cut = F.lit(t).cast("timestamp") if isinstance(t, str) else F.lit(t)
    fact = read_table(spark, root, "fact_sales", with_order=True)
    merge.merge_by_order(spark, paths, fact.where(F.col("ingested_at") < cut), 0)
    merge.merge_by_order(spark, paths, fact.where(~(F.col("ingested_at") < cut)), 1)
    return ingest.read_clean_table(spark, paths)
