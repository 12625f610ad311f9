"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dewline import tuning
from dewline.operators.components import connected_components


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` must be materialized, with ``node`` and ``parent`` columns. Each task first
    contracts a bounded partition of the edges in memory, so the distributed algorithm needs
    few iterations. The smallest node of a component has no output row.
    """
    num_partitions = edges.count() // tuning.group_rows(edges.sparkSession) + 1
    partitioned = edges.select("node", "parent").repartition(num_partitions)
    return connected_components(
        partitioned.mapInArrow(_contract_edges, "node long, parent long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "parent": nodes[roots]})
