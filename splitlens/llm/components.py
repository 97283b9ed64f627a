"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.storage import checkpoint


#: Links that one task reads. Few links go through few tasks, as most of a round is shuffling them.
LINKS_PER_TASK = 100_000


def _written(links: DataFrame) -> DataFrame:
    table = checkpoint(links)
    return table.coalesce(8 + table.count() // LINKS_PER_TASK)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns `node` and `component`.

    `links` has two columns of one type, read in both directions. Each round hangs all neighbours
    of a node on the smallest of them, first the larger and then the smaller ones, so chains shrink
    geometrically. A round's links are written to shared storage and nothing is collected. Nulls and
    links of a node to itself are ignored; an empty table gives an empty result. Smallest neighbours are
    written before they are joined, as Spark splits a hub's share of a join only if nothing else needs
    its rows together.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` != `{b}`").distinct()
    edges = _written(edges)
    while True:
        nested = edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi")
        if nested.isEmpty() and edges.groupBy("u").count().where("count > 1").isEmpty():
            break  # every node hangs directly on a smallest one, and on no other
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = checkpoint(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m")))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = checkpoint(edges.groupBy("u").agg(F.min("v").alias("m")))
        hung = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _written(hung.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.unionByName(roots).toDF("node", "component")
