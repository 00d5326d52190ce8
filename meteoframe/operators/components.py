"""Connected components of a table of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.session import written_table


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it is connected to: (node, component).

    Each pass connects a node's larger neighbours to its smallest one, then
    its smaller ones, until every component is a star around its smallest
    node.  The number of passes grows with the logarithm of the longest path.
    Nodes linked with nothing but themselves don't appear.
    """
    a, b = F.col("a"), F.col("b")
    stars = written_table(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                          "component-links")
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(b.alias("a"), F.col("low").alias("b")))).alias("s"))
                 .select("s.a", "s.b").where(a != b).distinct())
        stars = written_table(small, "component-stars")
