"""Spark SQL view definitions for the staging ("ELT") layer.

Each file defines one view as a SELECT over placeholders in braces, such as
``{raw_fact_sales}``.  ``render`` fills them with view names for SQL use;
``run`` binds DataFrames to them through ``spark.sql(..., **frames)``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_DIR = Path(__file__).parent

# Views in dependency order, with the inputs each one reads.
VIEWS = {
}


def text(view: str) -> str:
    return (_DIR / f"{view}.sql").read_text()


def render(view: str) -> str:
    """The view's SELECT with its inputs referenced by view name."""
    return text(view).format(**{name: name for name in VIEWS[view]})


def run(spark: SparkSession, view: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Evaluate the view's SELECT with DataFrames bound to its inputs."""
    return spark.sql(text(view), **{name: frames[name] for name in VIEWS[view]})
