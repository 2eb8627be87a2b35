"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the number
of edges, and after O(log^2 n) steps every component is a star centred on its minimum node. Each step is an
aggregation and a join, so the neighbours of a high-degree node are never collected in a single task.
"""

from itertools import cycle, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
)

from counterfoil.llm.corpus import join_lookup_table, store


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    """Return each ``node`` that has a smaller neighbour, its minimum neighbour (``least``) and whether it is a leaf."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in permutations(links.columns)
    ]
    by_node = links.select(inline(array(*directed_edges))).groupBy("node")
    min_neighbours = by_node.agg(
        F.min("other").alias("least"),
        (F.min("other") == F.max("other")).alias("is_leaf"),
    )
    return min_neighbours.filter(col("least") < col("node"))


def large_star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup_table(
        links, neighbours.withColumnRenamed("node", "low"), ["low"]
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def small_star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup_table(
        links, neighbours.withColumnRenamed("node", "high"), ["high"]
    )
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("least").alias("low"))


def star_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given a materialized edge list with columns ``a`` and ``b``.

    A component is identified by its minimum node, which is itself omitted from the result.
    """
    links = (
        pairs.filter(col("a") != col("b"))
        .select(greatest("a", "b"), least("a", "b"))
        .toDF("high", "low")
    )
    for step in cycle([large_star, small_star]):
        neighbours = store(_find_min_neighbours(links))
        if neighbours.filter(~col("is_leaf")).count() == 0:
            break
        links = store(step(links, neighbours))
    return neighbours.select("node", col("least").alias("component"))
