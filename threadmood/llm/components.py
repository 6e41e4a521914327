"""Connected components of a graph represented as an edge list.

Each task contracts a bounded partition of the edges with union-find. Partitions are then merged
with the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014). Each step is a min aggregation and a join, so a node's neighbours never have to be
collected in a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from threadmood.llm.tasks import map_batches
from threadmood.operators.skew import join_skewed
from threadmood.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component.

    Input edges point from a `node` to a smaller `root`. The smallest node of each component has no
    output row.
    """
    while True:
        links = materialize(links, "links")
        partitioned = links.repartition(links.count() // links_per_task + 1)
        contracted = map_batches(
            partitioned,
            _contract_local_components,
            "node long, root long",
            _concat_batches,
        )
        forest = materialize(contracted, "forest")
        if _is_star_forest(forest):
            return forest
        links = _small_star(materialize(_large_star(forest), "links"))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`/`right` pair and return the updated `roots`.

    `roots` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield pa.concat_batches(all_batches)


def _contract_local_components(links: pa.RecordBatch) -> Iterator[Sequence]:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_components(np.arange(len(nodes)), *np.split(node_indices, 2))]
    yield nodes[nodes != roots], roots[nodes != roots]


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = links.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).count() == 0


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest root of its current root."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    joined = join_skewed(links, min_roots, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    member = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_skewed(links, _min_root_per_node(links), "node", "left")
    return joined.select(member.alias("node"), col("smallest").alias("root")).distinct()
