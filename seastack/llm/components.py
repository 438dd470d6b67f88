"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastack.llm.tables import written


def _attach(links: DataFrame, larger_only: bool) -> DataFrame:
    """Attach each node's neighbours to the smallest node among them and itself."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(lowest, "a")
    kept = joined.where("b > a") if larger_only else joined
    return kept.select(F.col("b").alias("a"), F.col("low").alias("b"))


def _rows(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is its component's smallest node.

    Alternates the large-star and small-star steps until the links are stars; the number of
    rounds grows with the logarithm of the component size. Links of a node to itself, repeated
    links and null ends add nothing.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _rows(links)) != before:
        before = now
        both = links.union(links.select(F.col("b"), F.col("a")))
        large = _attach(both, larger_only=True).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            down.join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .union(lowest.toDF("a", "b"))
        )
        links = written(
            small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
        )
    roots = links.toDF("node", "root")
    return roots.union(roots.select("root", "root").distinct())
