"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read from there on."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Hang each node's neighbours on its smallest one: the larger ones, or the smaller ones and itself."""
    both = links if small else links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.min(F.least("low", "high")).alias("root"))
    hung = both.join(least, "high")
    if small:
        hung = hung.select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
    else:
        hung = hung.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).union(
            least.where("root < high").select("high", F.col("root").alias("low"))
        )
    return hung.where("low < high").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node it is connected with.

    ``links`` has columns high and low with low < high.  Stars are rebuilt until they
    no longer change; the number of passes grows with the logarithm of the longest
    path.  A node with very many links is joined, never gathered.
    """
    links = stored(links.select("high", "low").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        links = stored(_star(_star(links, small=False), small=True))
