"""Merge a new load of raw sales rows into an existing clean fact table by order_id.

The first load of an order wins: batch rows whose order is already in the
table are skipped, and among batch rows of one order the earliest load is
taken.  Accepted rows are appended as one new folder, so existing files never
change and merging the same batch again inserts nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.streaming.ingest import BATCH, IngestPaths, _stored, accept

log = logging.getLogger(__name__)


def merge_by_order(spark: SparkSession, paths: IngestPaths, batch: DataFrame, batch_id: int) -> dict:
    """Append batch rows for orders not yet in the table; report inserted and skipped rows.

    ``batch`` carries the stored-position columns.  ``batch_id`` names the new
    folder and must be larger than every committed batch.
    """
    table = _stored(spark, paths.fact)
    if table is not None:
        newest = table.agg(F.max(BATCH)).first()[0]
        batch_id = max(batch_id, (newest if newest is not None else -1) + 1)
    accepted = accept(batch, table)
    out_dir = f"{paths.fact}/{BATCH}={batch_id}"
    accepted.write.mode("overwrite").parquet(out_dir)
    inserted = spark.read.parquet(out_dir).count()
    total = batch.count()
    result = {"inserted": inserted, "skipped": total - inserted}
    log.info("merge into %s: %s", paths.fact, result)
    return result
