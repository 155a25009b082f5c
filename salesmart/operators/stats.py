"""Exploratory statistics over the wide sales table W.

Every chart of the exploratory report is re-aimed as the table behind it.
Inputs are all W rows with no validity filter; rows repeated by the star join
count each time.

Scale notes.  Global figures (bounds, quartiles) are computed once into a
one-row frame and joined back by broadcast: the broadcast side has exactly
one row (or one per known tier).  Exact quartiles use ranking.exact_quantiles,
which narrows the search by a sketch and counts, instead of buffering all of them in
one aggregate; the ``approx_*`` variants use Spark's percentile sketch for
very large inputs.  Figures that take several passes first keep the column they
read; with ``stored`` the input is a stored table, which is read again instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampType

from salesmart.operators import ranking
from salesmart.operators.clean import TIERS
from salesmart.functions import money
from salesmart.session import ensure_checkpoint_dir

_AMOUNT = "total_amount"


def _amount() -> Column:
    return F.col(_AMOUNT)


def column_profile(w: DataFrame) -> DataFrame:
    """One row per column: non-NULL count, distinct count (text), mean/std/min/max (numbers, dates).

    Numbers and dates are summed up side by side in one pass.  A second pass unpivots
    the text columns and counts each distinct value, so that no column's values
    meet in one task.
    """
    kinds = {}
    texts, numbers, stats = [], [], []
    for field in w.schema.fields:
        name, c, t = field.name, F.col(field.name), field.dataType
        if isinstance(t, (StringType, BooleanType)):
            kinds[name] = "text"
            texts.append(c.cast("string").alias(name))
            continue
        if isinstance(t, DateType):
            kinds[name], number = "date", F.unix_date(c).cast("double")
        elif isinstance(t, TimestampType):
            kinds[name], number = "date", F.unix_micros(c).cast("double") / F.lit(86400e6)
        elif isinstance(t, NumericType):
            kinds[name], number = "number", c.cast("double")
        else:
            kinds[name], number = "other", F.when(c.isNotNull(), F.lit(0.0))
        numbers.append(number.alias(name))
        stats.append(
            F.struct(
                F.lit(name).alias("c"),
                F.count(c).alias("non_null"),
                F.lit(0).cast("bigint").alias("_distinct"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min_value"),
                F.max(c).alias("max_value"),
            )
        )
    frames = []
    if numbers:
        frames.append(w.select(*numbers).agg(F.array(*stats).alias("_s")).select(F.inline("_s")))
    if texts:
        per_value = w.select(*texts).unpivot([], [n for n, k in kinds.items() if k == "text"], "c", "t")
        per_value = per_value.where(F.col("t").isNotNull()).groupBy("c", "t").agg(F.count(F.lit(1)).alias("n"))
        nothing = [F.lit(None).cast("double").alias(x) for x in ("mean", "std", "min_value", "max_value")]
        frames.append(
            per_value.groupBy("c")
            .agg(F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("_distinct"))
            .select("*", *nothing)
        )
    per_column = reduce(DataFrame.unionByName, frames)
    # Every column gets a row, values or not: the schema's column list (a bounded broadcast).
    names = w.sparkSession.createDataFrame(
        [(name, kind, i) for i, (name, kind) in enumerate(kinds.items())], "c string, kind string, _ord int"
    )
    per_column = F.broadcast(names).join(per_column, "c", "left").fillna(0, subset=["non_null", "_distinct"])
    kind = F.col("kind")
    has = F.col("non_null") > 0
    numeric = kind.isin("number", "date")
    out = per_column.select(
        "_ord",
        F.col("c").alias("column_name"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.when((kind == "text") & has, F.col("_distinct")).cast("bigint").alias("distinct_count"),
        F.when(numeric & has, F.col("mean")).alias("mean"),
        F.when((kind == "number") & has, F.col("std")).alias("std"),
        F.when(numeric & has, F.col("min_value")).alias("min_value"),
        F.when(numeric & has, F.col("max_value")).alias("max_value"),
    )
    return out.orderBy("_ord").drop("_ord")


def histogram(values: DataFrame, col: str, bins: int = 60, stored: bool = False) -> DataFrame:
    """Equal-width histogram of non-NULL ``col``: bins from min to max, left-closed,
    the last also closed on the right, empty bins kept.  When min equals max the
    range is widened by 0.5 on each side.  No rows when there are no values."""
    x = F.col(col).cast("double")
    # Two passes (bounds, then bins) read one materialized column, not the input plan.
    vals = _materialized(values.where(F.col(col).isNotNull()).select(x.alias("_x")), stored)
    # One scalar subquery yields both bounds, so the input is scanned once for them.
    bounds = vals.agg(F.struct(F.min("_x").alias("mn"), F.max("_x").alias("mx")).alias("_b")).scalar()
    mn, mx = bounds.getField("mn"), bounds.getField("mx")
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    wd = (hi - lo) / bins
    guess = F.floor((F.col("_x") - lo) / wd)
    # Correct the guess by one where floating point put x across an edge.
    b = (
        F.when(F.col("_x") < lo + guess * wd, guess - 1)
        .when(F.col("_x") >= lo + (guess + 1) * wd, guess + 1)
        .otherwise(guess)
    )
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).where(mn.isNotNull())
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * wd).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * wd).alias("bin_hi"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def amount_histogram(w: DataFrame, bins: int = 60, stored: bool = False) -> DataFrame:
    return histogram(w.select(_AMOUNT), _AMOUNT, bins, stored)


def log_amount_histogram(w: DataFrame, bins: int = 60, stored: bool = False) -> DataFrame:
    logged = w.where(_amount() > -1).select(F.log1p(_amount().cast("double")).alias("_log"))
    return histogram(logged, "_log", bins, stored)


def correlation_matrix(w: DataFrame, cols: Sequence[str] = ("qty", "unit_price", "total_amount", "discount_pct")) -> DataFrame:
    """Pearson r for every ordered pair, over rows with no NULL among ``cols``."""
    cols = list(cols)
    rows = w.dropna(subset=cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.stddev_samp(c).alias(f"_sd_{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs += [F.covar_samp(a, b).alias(f"_cv_{a}_{b}") for a, b in pairs]
    one = rows.agg(*aggs)
    cells = []
    for a in cols:
        for b in cols:
            sd_a, sd_b = F.col(f"_sd_{a}"), F.col(f"_sd_{b}")
            if a == b:
                r = F.when(sd_a > 0, F.lit(1.0))
            else:
                cv = F.col(f"_cv_{a}_{b}") if (a, b) in pairs else F.col(f"_cv_{b}_{a}")
                r = F.when((sd_a > 0) & (sd_b > 0), cv / (sd_a * sd_b))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return one.select(F.inline(F.array(*cells)))


def _quartiles(w: DataFrame, group_cols: Sequence[str] = (), materialize: bool = True) -> DataFrame:
    return ranking.exact_quantiles(
        w, _AMOUNT, (0.25, 0.5, 0.75), ("q1", "median", "q3"), group_cols, materialize=materialize
    )


def _materialized(df: DataFrame, stored: bool = False) -> DataFrame:
    """Checkpoint a narrow projection that several passes read, unless it comes from a stored table."""
    if stored:
        return df
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tier_box_stats(w: DataFrame, stored: bool = False) -> DataFrame:
    """Box-plot statistics of order amount per known tier."""
    rows = _materialized(w.where(F.col("tier").isin(list(TIERS)) & _amount().isNotNull()).select("tier", _AMOUNT), stored)
    q = _quartiles(rows, ["tier"], materialize=False).select(
        "tier", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("_iqr")
    )
    lo = F.col("q1") - 1.5 * F.col("_iqr")
    hi = F.col("q3") + 1.5 * F.col("_iqr")
    x = _amount().cast("double")
    # At most one row per known tier: a bounded broadcast.
    joined = rows.join(F.broadcast(q), "tier")
    return (
        joined.groupBy("tier", "q1", "median", "q3")
        .agg(
            F.min(F.when(x >= lo, x)).alias("whisker_lo"),
            F.max(F.when(x <= hi, x)).alias("whisker_hi"),
            F.count_if((x < lo) | (x > hi)).alias("fliers"),
        )
        .orderBy(F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("tier")))
    )


def _fences(quartiles: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - k * iqr).alias("lower_bound"),
        (F.col("q3") + k * iqr).alias("upper_bound"),
    )


def iqr_outliers(w: DataFrame, k: float = 1.5, stored: bool = False) -> DataFrame:
    """W rows whose amount lies strictly outside [Q1 - k IQR, Q3 + k IQR]."""
    fences = _fences(_quartiles(w.select(_AMOUNT), materialize=not stored), k)
    lower, upper = fences.select("lower_bound").scalar(), fences.select("upper_bound").scalar()
    x = _amount().cast("double")
    return w.where((x < lower) | (x > upper))


def _summary(w: DataFrame, fences: DataFrame) -> DataFrame:
    """Outlier figures for fences given as a one-row frame (empty when there are no values)."""
    f = {c: fences.select(c).scalar() for c in ("q1", "q3", "iqr", "lower_bound", "upper_bound")}
    x = _amount().cast("double")
    outside = (x < f["lower_bound"]) | (x > f["upper_bound"])
    counts = w.agg(
        F.count_if(outside).alias("outlier_rows"),
        F.count(F.lit(1)).alias("_all"),
        F.coalesce(F.sum(F.when(outside, _amount())), F.lit(0)).cast("decimal(38,2)").alias("outlier_revenue"),
    )
    return counts.select(
        *[f[c].alias(c) for c in ("q1", "q3", "iqr", "lower_bound", "upper_bound")],
        "outlier_rows",
        F.try_divide(F.col("outlier_rows") * 100.0, F.col("_all")).alias("outlier_pct"),
        "outlier_revenue",
    )


def outlier_summary(w: DataFrame, k: float = 1.5, stored: bool = False) -> DataFrame:
    """One row: quartiles, fences, outlier count, percent of all rows and revenue."""
    amounts = _materialized(w.select(_AMOUNT), stored)
    return _summary(amounts, _fences(_quartiles(amounts, materialize=False), k))


def approx_outlier_summary(w: DataFrame, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """outlier_summary with sketch quartiles (rank error at most n / accuracy)."""
    q = w.agg(F.percentile_approx(_amount().cast("double"), [0.25, 0.75], accuracy).alias("_q"))
    q = q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    return _summary(w, _fences(q, k))


def monthly_trend(w: DataFrame) -> DataFrame:
    return (
        w.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.coalesce(F.sum(_amount()), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
        .orderBy("month_start")
    )


def category_mix(w: DataFrame) -> DataFrame:
    per = w.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.coalesce(F.sum(_amount()), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count("order_id").alias("orders"),
    )
    # One row per category: a small, unpartitioned window.
    total = F.sum("orders").over(Window.partitionBy())
    return per.select(
        "category", "revenue", "orders", F.try_divide(F.col("orders") * 100.0, total).alias("order_share_pct")
    ).orderBy(F.desc("revenue"), "category")


def city_tier_matrix(w: DataFrame) -> DataFrame:
    rows = w.where(F.col("city").isNotNull() & F.col("tier").isNotNull())
    return rows.groupBy("city").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("tier") == t, _amount())), F.lit(0)).cast("decimal(38,2)").alias(t.lower())
            for t in TIERS
        ]
    )


def _zero_filled_matrix(cells: DataFrame, row: str, col: str, value: str, zero) -> DataFrame:
    """Long-form matrix over every (row label, column label) pair, missing cells zero.

    The aggregated cells are stored once, so the input is evaluated once; the grid of
    labels is as large as the result.  Labels compare exactly, case included.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.checkpoint()
    grid = cells.select(row).distinct().crossJoin(cells.select(col).distinct())
    out = grid.join(cells, [row, col], "left")
    return out.select(row, col, F.coalesce(F.col(value), F.lit(zero)).cast(cells.schema[value].dataType).alias(value))


def channel_status_matrix(w: DataFrame) -> DataFrame:
    rows = w.where(F.col("channel").isNotNull() & F.col("status").isNotNull())
    counts = rows.groupBy("channel", "status").agg(F.count("order_id").alias("orders"))
    return _zero_filled_matrix(counts, "channel", "status", "orders", 0)


def category_year_matrix(w: DataFrame) -> DataFrame:
    rows = w.where(F.col("category").isNotNull() & F.col("order_year").isNotNull())
    sums = rows.groupBy("category", "order_year").agg(
        F.coalesce(F.sum(_amount()), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    return _zero_filled_matrix(sums, "category", "order_year", "revenue", 0)


def age_group_summary(w: DataFrame) -> DataFrame:
    return (
        w.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(
            F.coalesce(F.sum(_amount()), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
            F.count("order_id").alias("orders"),
            money.mean(_amount()).alias("avg_order"),
        )
        .orderBy(F.desc("revenue"), "age_group")
    )
