"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges, and each node is assigned
the candidate root with the lowest random priority. Edges are then rewritten to connect roots.
Redrawing priorities eliminates a constant fraction of nodes per iteration, so even a long chain
needs only a logarithmic number of iterations (Boegeholz, Brand and Todor, ICDE 2020).
"""

from collections.abc import Iterator
from itertools import count, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.kernels import find_local_roots
from tallymill.workspace import materialize

# At 10,000 rows per Arrow batch, a task contracts two million edges at a time.
BATCHES_PER_BLOCK = 200


def _assign_roots(edges: DataFrame, seed: int) -> DataFrame:
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            pdf = pd.concat(block)
            yield find_local_roots(
                pdf["node"].to_numpy(), pdf["other"].to_numpy(), seed
            )

    # A task that holds all of a node's edges merges its neighbours in one pass. Range partitioning
    # co-locates those edges while still splitting high-degree nodes across tasks.
    symmetric_edges = edges.unionByName(
        edges.select("other", "node").toDF("node", "other")
    )
    partitioned = symmetric_edges.repartitionByRange("node", "other")
    candidates = partitioned.mapInPandas(
        contract_partition, "node long, root long, priority long"
    )
    return candidates.groupBy("node").agg(F.min_by("root", "priority").alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    def relabel_and_swap(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, roots, "node")
        return joined.select(F.col("other").alias("node"), F.col("root").alias("other"))

    partially_relabelled = materialize(relabel_and_swap(edges).distinct(), "edges")
    return (
        relabel_and_swap(partially_relabelled)
        .where(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by an arbitrary member node.

    Node ids must be non-null integers. Use a self-loop to keep an isolated node in the result.
    """
    endpoints = F.col(source).cast("long").alias("node"), F.col(target).cast(
        "long"
    ).alias("other")
    edges = materialize(edges.select(*endpoints), "edges")
    root_mappings = []
    for seed in count():
        root_mappings.append(materialize(_assign_roots(edges, seed), "roots"))
        edges = materialize(_contract_edges(edges, root_mappings[-1]), "edges")
        if edges.isEmpty():
            break

    # Resolve the root mappings in reverse order, since later iterations produce smaller ones.
    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        root_lookup = components.select(
            F.col("node").alias("root"), F.col("root").alias("later")
        )
        resolved = lookup_join(roots, root_lookup, "root", "left")
        components = materialize(
            resolved.select("node", F.coalesce("later", "root").alias("root"))
        )
    return components.withColumnRenamed("root", "component")
