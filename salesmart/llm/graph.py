"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint


def components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node it reaches) for every node of `links` (a, b).

    Each round hangs the larger neighbours of every node, then the smaller ones, on its
    smallest neighbour, until every component is a star. The number of links never grows,
    and a node with very many links is only ever joined with one row.
    """
    links = checkpoint(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = checkpoint(both.groupBy("a").agg(F.min("b").alias("m")))
        larger = checkpoint(both.join(least, "a").where("b > a")
                            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = checkpoint(larger.groupBy("a").agg(F.min("b").alias("m")))
        links = checkpoint(larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(least).distinct())
        now = links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
