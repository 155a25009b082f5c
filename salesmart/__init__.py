"""salesmart: retail star-schema analytics on Spark.

The package cleans and validates raw sales tables, builds staging views and
marts, and computes revenue trends, RFM segments, cohort retention, statistical
profiles, business KPIs and sliceable BI measures.  Every operator is a
function from DataFrames to DataFrames built from Spark's own operators, so
Catalyst plans the work and it scales with the cluster.

Layout:
  functions/  Column expressions (text cleaning, exact money, calendar parts).
  sources/    Table schemas, Parquet/CSV readers, landing and warehouse writers.
  operators/  DataFrame -> DataFrame business logic.
  plans/      Jobs that read tables from a folder and run operators end to end.
  streaming/  Incremental ingestion and streaming aggregates.
  sql/        Spark SQL view definitions for the ELT layer.
"""

__version__ = "0.1.0"
