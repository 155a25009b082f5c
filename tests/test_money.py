"""Rounding and means of money values, worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import money


def test_a_value_just_under_the_half_rounds_down(spark):
    row = spark.range(1).select(
        money.exact_mean(F.lit(Decimal("99.99")), F.lit(20000), 2).alias("mean"),  # 0.0049995
        money.exact_mean(F.lit(Decimal("0.01")), F.lit(2), 2).alias("half"),
        money.rounded_pct(F.lit(Decimal("-0.50")), F.lit(Decimal("100.00")), 0).alias("pct"),
    ).first()
    assert row == (Decimal("0.00"), Decimal("0.01"), -1.0)


def test_unrounded_mean_keeps_double_precision(spark):
    rows = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.00"),), (Decimal("2.00"),), (None,)], "x decimal(18,2)")
    assert rows.agg(money.mean("x")).first()[0] == 4 / 3
    assert rows.where("x is null").agg(money.mean("x")).first()[0] is None
