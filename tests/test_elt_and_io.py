"""Staging views, marts, landing and CSV export."""

import pytest
from salesmart.sources.tables import read_table


def test_land_raw_tables_rejects_mistyped_column(spark, tmp_path):
    bad = tmp_path / "bad"
    # A made-up customer table whose tier column is stored as a number.
    spark.createDataFrame([("C1", "Pune", 3, "25-34")], "customer_id string, city string, tier int, age_group string").write.parquet(
        str(bad / "dim_customers.parquet")
    )
    with pytest.raises(ValueError, match="tier"):
        read_table(spark, str(bad), "dim_customers")
