"""Streaming ingestion, streaming monthly revenue and merge by order."""

import glob
import os
import shutil

import pyspark.sql.functions as F
import pytest

from salesmart.operators import analyses
from salesmart.plans import incremental
from salesmart.plans.tables import StarSchema
from salesmart.sources.tables import read_table
from salesmart.streaming import ingest, merge
from salesmart.streaming.ingest import FACT_COLUMNS


def _expected_fact(spark, root):
    """F with the earliest load kept per order (ties by stored position), by brute force."""
    raw = read_table(spark, root, "fact_sales", with_order=True)
    first = ingest.earliest_per_order(raw)
    from salesmart.operators import clean

    return clean.derive_fact_columns(first.select(*raw.columns[:8])).select(*FACT_COLUMNS)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_fact(spark, odd_root, tmp_path_factory):
    """The odd fact rewritten as five files in load order, to stream in five batches."""
    folder = tmp_path_factory.mktemp("split")
    raw = read_table(spark, odd_root, "fact_sales")
    ordered = raw.orderBy("ingested_at", "order_id")
    ordered.repartitionByRange(5, "ingested_at").sortWithinPartitions("ingested_at").write.parquet(str(folder / "fact"))
    # The file source takes files in modification order: make it the load order.
    parts = sorted(glob.glob(str(folder / "fact" / "*.parquet")))
    for i, part in enumerate(parts):
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder / "fact")


def test_ingest_equals_batch_clean_fact(spark, mid_root, tmp_path):
    got = incremental.incremental_fact_ingest(spark, mid_root, str(tmp_path / "t"))
    _same(got, _expected_fact(spark, mid_root))
    # sf tables are stored in load order, so this is also the load-style F.
    _same(got, StarSchema(spark, mid_root).fact)


def test_ingest_survives_restart(spark, split_fact, tmp_path):
    parts = sorted(glob.glob(os.path.join(split_fact, "*.parquet")))
    assert len(parts) == 5
    source = tmp_path / "source"
    source.mkdir()
    # First run sees two files, then stops.
    for p in parts[:2]:
        shutil.copy2(p, source)
    paths = ingest.IngestPaths(str(tmp_path / "resumed"))
    ingest.start_ingest(spark, str(source), paths, "*.parquet").awaitTermination()
    first = ingest.read_clean_table(spark, paths).count()
    # The rest arrive; the second run resumes after the last committed batch.
    for p in parts[2:]:
        shutil.copy2(p, source)
    ingest.start_ingest(spark, str(source), paths, "*.parquet").awaitTermination()
    resumed = sorted(ingest.read_clean_table(spark, paths).collect())
    assert first < len(resumed)
    one_run = ingest.IngestPaths(str(tmp_path / "one_run"))
    ingest.start_ingest(spark, split_fact, one_run, "*.parquet", 1).awaitTermination()
    assert resumed == sorted(ingest.read_clean_table(spark, one_run).collect())
    assert sorted(ingest.read_monthly(spark, paths).collect()) == sorted(ingest.read_monthly(spark, one_run).collect())


def test_replayed_batch_is_idempotent(spark, split_fact, tmp_path):
    paths = ingest.IngestPaths(str(tmp_path / "t"))
    ingest.start_ingest(spark, split_fact, paths, "*.parquet", 1).awaitTermination()
    once = sorted(ingest.read_clean_table(spark, paths).collect())
    months_once = sorted(ingest.read_monthly(spark, paths).collect())
    # Simulate a stop after the last batch wrote its output but before it was marked done:
    # the restarted query runs that batch again from the previous state.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))
    ingest.start_ingest(spark, split_fact, paths, "*.parquet", 1).awaitTermination()
    assert os.path.exists(os.path.join(commits, str(last)))
    assert sorted(ingest.read_clean_table(spark, paths).collect()) == once
    assert sorted(ingest.read_monthly(spark, paths).collect()) == months_once


def test_streaming_monthly_revenue_matches_batch(spark, odd_root, split_fact, tmp_path):
    paths = ingest.IngestPaths(str(tmp_path / "t"))
    ingest.start_ingest(spark, split_fact, paths, "*.parquet", 1).awaitTermination()
    got = ingest.read_monthly(spark, paths)
    table = ingest.read_clean_table(spark, paths)
    want = (
        table.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue"))
    )
    _same(got, want)


def test_merge_by_order(spark, mid_root, tmp_path):
    merged = incremental.fact_merge_by_order(spark, mid_root, "2023-06-01 00:00:00", str(tmp_path / "m"))
    _same(merged, _expected_fact(spark, mid_root))
    # Merging the same batch again inserts nothing.
    paths = ingest.IngestPaths(str(tmp_path / "m"))
    fact = read_table(spark, mid_root, "fact_sales", with_order=True)
    result = merge.merge_by_order(spark, paths, fact.where(F.col("ingested_at") >= F.lit("2023-06-01").cast("timestamp")), 5)
    assert result["inserted"] == 0
    _same(ingest.read_clean_table(spark, paths), merged)


def test_streamed_fact_feeds_queries(spark, mid_root, tmp_path):
    table = incremental.incremental_fact_ingest(spark, mid_root, str(tmp_path / "t"))
    a = analyses.revenue_by_year(table).collect()
    b = analyses.revenue_by_year(StarSchema(spark, mid_root).fact).collect()
    assert a == b


def test_fact_stored_as_a_folder_gives_the_same_tables(spark, odd_root, tmp_path):
    """Part files whose file times run against the load order change nothing."""
    from salesmart.plans.incremental import incremental_fact_ingest, streaming_monthly_revenue

    folder = tmp_path / "fact_sales.parquet"
    read_table(spark, odd_root, "fact_sales").repartitionByRange(4, "ingested_at").write.parquet(str(folder))
    for i, part in enumerate(sorted(folder.glob("*.parquet"))):
        os.utime(part, (1_700_000_000 - i, 1_700_000_000 - i))
    keys = ["order_id", "ingested_at"]
    _same(incremental_fact_ingest(spark, str(tmp_path)).select(keys), incremental_fact_ingest(spark, odd_root).select(keys))
    assert streaming_monthly_revenue(spark, str(tmp_path)).count() == streaming_monthly_revenue(spark, odd_root).count()
