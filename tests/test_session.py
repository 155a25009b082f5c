"""Jobs on a session that has no folder for checkpoints set."""

import os
import subprocess
import sys


def test_jobs_run_without_a_checkpoint_folder(odd_root, tmp_path):
    """In a process of its own that reads no Spark defaults."""
    code = f"""
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
spark = spark.config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", {str(tmp_path / "warehouse")!r}).getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
from salesmart.plans import etl, sql_queries
assert sql_queries.rfm_segments(spark, {odd_root!r}).count() > 0
assert etl.etl_warehouse_load(spark, {odd_root!r}).count() > 0
"""
    (tmp_path / "conf").mkdir()
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf")})
