"""Source table schemas and readers.

Every source is one Parquet dataset per table, found at ``<root>/<name>.parquet``
(a file or a folder of part files).  Reads are checked against a declared
schema: a missing or mistyped column fails the job instead of turning values
into NULLs.

Several cleaning steps keep "the first stored row" of a key.  Stored order is
the file path, then the row's position inside its file, both taken from
Spark's hidden ``_metadata`` column, so the order does not depend on how the
files are split into tasks or on the session's parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

FACT_SALES = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("order_date", DateType()),
        StructField("qty", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("total_amount", MONEY),
        StructField("ingested_at", TimestampType()),
    ]
)

DIM_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("city", StringType()),
        StructField("tier", StringType()),
        StructField("age_group", StringType()),
    ]
)

DIM_PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
    ]
)

DIM_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("channel", StringType()),
        StructField("discount_pct", IntegerType()),
        StructField("status", StringType()),
    ]
)

DIM_DATE = StructType(
    [
        StructField("date", DateType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_orders": DIM_ORDERS,
    "dim_date": DIM_DATE,
}

TABLES = tuple(SCHEMAS)

# Columns that carry stored order.
FILE_COL = "_src_file"
ROW_COL = "_src_row"
ORDER_COLS = (FILE_COL, ROW_COL)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(found: DataType, wanted: DataType) -> bool:
    if isinstance(wanted, TimestampType):
        # Parquet timestamps written without UTC adjustment read as TIMESTAMP_NTZ;
        # both carry the same instants for UTC sessions.
        return found.typeName() in ("timestamp", "timestamp_ntz")
    return found == wanted


def _checked_columns(df: DataFrame, name: str, schema: StructType | None = None) -> list:
    schema = schema or SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, TimestampType) and found[field.name] != field.dataType:
            c = c.cast(TimestampType()).alias(field.name)
        cols.append(c)
    return cols


def check_schema(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Select the declared columns in declared order, or raise SchemaMismatch."""
    return df.select(*_checked_columns(df, name, schema))


def read_table(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one source table, checked against its schema.

    With ``with_order`` the result also has ``_src_file`` and ``_src_row``,
    the stored position of every row.
    """
    raw = spark.read.parquet(table_path(root, name))
    cols = _checked_columns(raw, name)
    if with_order:
        cols += [
            F.col("_metadata.file_path").alias(FILE_COL),
            F.col("_metadata.row_index").alias(ROW_COL),
        ]
    return raw.select(*cols)


def read_all(spark: SparkSession, root: str, with_order: bool = False) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name, with_order) for name in TABLES}
