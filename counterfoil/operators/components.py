"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours. The
ranking alternates between node id order, which collapses a star centred on its smallest node in one step,
and hash order, which shortens any chain by a constant factor. The number of iterations is therefore
logarithmic in the size of the largest component, and each iteration only processes components that have
not yet converged. Once few enough edges remain, a single task finishes them with union-find.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from counterfoil import settings
from counterfoil.operators.frames import map_partition_rows
from counterfoil.operators.joins import join_lookup
from counterfoil.storage.scratch import materialize


def _find_merge_targets(links: DataFrame, iteration: int) -> DataFrame:
    symmetric_links = links.select(
        inline(
            array(
                *(
                    struct(col(src).alias("node"), col(dst).alias("other"))
                    for src, dst in ("ab", "ba")
                )
            )
        )
    )

    def sort_key(column: str) -> Column:
        rank = xxhash64(lit(iteration), column) if iteration % 2 else lit(0)
        return struct(rank.alias("rank"), col(column).alias("id"))

    return symmetric_links.groupBy("node").agg(
        F.min(least(sort_key("node"), sort_key("other")))["id"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its merge target, if it has one."""
    joined = join_lookup(df, targets.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _union_find(links: Iterator[dict]) -> Iterator[tuple]:
    """Compute ``(node, component)`` pairs in memory, using union by size."""
    members_by_node = {}
    for link in links:
        smaller, larger = sorted(
            (members_by_node.setdefault(node, [node]) for node in link.values()),
            key=len,
        )
        if smaller is not larger:
            larger.extend(smaller)
            members_by_node.update(dict.fromkeys(smaller, larger))
    return ((node, members[0]) for node, members in members_by_node.items())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``a``, ``b``; numeric or string) with a representative node as ``component``."""
    max_task_links = settings.TASK_LINKS.of(links.sparkSession)
    node_type = dict(links.dtypes)["a"]
    links = materialize(links.select("a", "b"))
    merge_history = []
    for iteration in count():
        merge_history.append(materialize(_find_merge_targets(links, iteration)))
        contracted = _relabel_nodes(
            _relabel_nodes(links, "a", merge_history[-1]), "b", merge_history[-1]
        ).filter(col("a") != col("b"))
        links = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        if links.count() <= max_task_links:
            break
    components = map_partition_rows(
        links.coalesce(1), _union_find, f"node {node_type}, component {node_type}"
    )
    for merge_targets in reversed(merge_history):
        components = materialize(_relabel_nodes(merge_targets, "component", components))
    return components
