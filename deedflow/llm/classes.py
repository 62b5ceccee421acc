"""Connected components of linked documents. Contracting edges per task first avoids most passes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from deedflow.llm.corpus import materialize_and_count
from deedflow.llm.tasks import Record, map_partitions
from deedflow.operators.components import connected_components
from deedflow.operators.joins import skew_aware_join

EDGE_SCHEMA = "node long, root long"

_LINKS_PER_TASK = 1_000_000


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    edges_df, n_edges = materialize_and_count(edges_df, "links")
    if not n_edges:
        return edges_df
    coalesced_df = edges_df.coalesce(n_edges // _LINKS_PER_TASK + 1)
    return connected_components(
        map_partitions(coalesced_df, _contract_edges, EDGE_SCHEMA)
    )


def relabel_with_roots(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with the smallest id in its connected component."""
    roots_df = components_df.withColumnRenamed("node", column)
    joined_df = skew_aware_join(df, roots_df, [column], "left", spread_by="doc_id")
    return joined_df.withColumn(column, coalesce("root", column)).drop("root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Contract each chunk of about ``_LINKS_PER_TASK`` edges into one star graph per component."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append([batch["node"].to_numpy(), batch["root"].to_numpy()])
        n_buffered += len(batch)
        if n_buffered >= _LINKS_PER_TASK:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> Record:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return {"node": nodes, "root": nodes[roots]}
