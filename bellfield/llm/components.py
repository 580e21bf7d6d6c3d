"""Distributed connected components for graphs too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., 2014) contract each component into a star rooted at its
smallest node. Between iterations, each task also contracts its local edges, which eliminates most iterations.
To avoid skew on high-degree nodes, minima are aggregated map-side first and joins are salted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from bellfield.llm.frames import salted_join
from bellfield.sources.storage import materialize, scratch_tables

EDGES_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1 << 20


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root ``node`` to its ``root``, the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_local_components(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield compute_star_edges(
                    *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
                )
                buffer = []
        if buffer:
            yield compute_star_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )

    return edges_df.coalesce(1 + edges_df.count() // edges_per_task).mapInArrow(
        contract_partition, EDGES_SCHEMA
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints_df = edges_df.select("node", lit(1).alias("is_leaf")).union(
        edges_df.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n_edges")
    )
    return degrees_df.filter("is_leaf = 1 AND n_edges > 1").isEmpty()


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
    return salted_join(edges_df, min_roots_df, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    min_roots_df = _get_min_roots(edges_df)
    root_edges_df = (
        salted_join(edges_df, min_roots_df, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_roots_df.union(root_edges_df).toDF("node", "root").distinct()


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component."""
    with scratch_tables(pairs_df.sparkSession, "components") as checkpoint:
        edges_df = checkpoint(
            _contract_local_components(checkpoint(pairs_df), edges_per_task)
        )
        while not _is_star_forest(edges_df):
            edges_df = checkpoint(
                _contract_local_components(
                    checkpoint(_small_star(checkpoint(_large_star(edges_df)))),
                    edges_per_task,
                )
            )
        return materialize(edges_df, "components")
