"""Per-link flow from routing demand between weighted vertices along shortest paths.

A *demands* table holds the links of any number of possibly overlapping graphs. Each row has a ``graph`` key, that
graph's ``n_vertices``, ``n_links`` and ``n_senders``, and a send and receive weight per endpoint: ``src_sends``,
``src_gets``, ``dst_sends`` and ``dst_gets``. The demand from one vertex to another is the sender's send weight times
the receiver's receive weight, so each sender requires one traversal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expr, struct

from patronlens.operators.graph import traversal
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.kernels import compute_link_credits, encode_links
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.joins import symmetrize_pairs
from patronlens.workspace import materialize, materialize_counted, repartition_by_keys

SOURCES_PER_TASK = 256

_WEIGHT_COLUMNS = [
    f"{endpoint}_{role}" for role in ("sends", "gets") for endpoint in LINK_KEY
]


def build_demands(
    links: DataFrame,
    graph_key: Column,
    size_cols: list[str | Column],
    weight_cols: list[str | Column],
) -> DataFrame:
    """Convert ``links`` to a demands table from three ``size_cols`` and four ``weight_cols`` (send weights, then receive weights)."""
    weight_cols = [
        (col(weight) if isinstance(weight, str) else weight).cast("double")
        for weight in weight_cols
    ]
    output_cols = [
        "graph",
        *LINK_KEY,
        "n_vertices",
        "n_links",
        "n_senders",
        *_WEIGHT_COLUMNS,
    ]
    return links.select(graph_key, *LINK_KEY, *size_cols, *weight_cols).toDF(
        *output_cols
    )


def _compute_flows_in_tasks(demands: DataFrame) -> DataFrame:
    """Compute flows by replicating each graph to one task per batch of senders."""

    def compute_batch_flows(table: pa.Table) -> pa.Table:
        ids, src, dst = encode_links(table)
        send_weights, receive_weights = np.zeros((2, len(ids)))
        (
            send_weights[src],
            send_weights[dst],
            receive_weights[src],
            receive_weights[dst],
        ) = (table[col_name].to_numpy() for col_name in weight_cols)
        senders = np.flatnonzero(send_weights)[
            table["batch"][0].as_py() :: table["n_batches"][0].as_py()
        ]
        credits = compute_link_credits(
            len(ids), src, dst, senders, send_weights, receive_weights
        )
        return table.select(["src", "dst"]).append_column("credit", pa.array(credits))

    weight_cols = _WEIGHT_COLUMNS
    batches = demands.select(
        "graph",
        *LINK_KEY,
        *weight_cols,
        ceil(col("n_senders") / SOURCES_PER_TASK).alias("n_batches"),
    )
    batches = repartition_by_keys(
        batches.withColumn("batch", expr("explode(sequence(0, n_batches - 1))")),
        "graph",
        "batch",
    )
    return batches.groupBy("graph", "batch").applyInArrow(
        compute_batch_flows, "src string, dst string, credit double"
    )


def _compute_flows_with_joins(demands: DataFrame) -> DataFrame:
    links = demands.withColumns(
        {endpoint: struct("graph", col(endpoint).alias("id")) for endpoint in LINK_KEY}
    )
    symmetric_links = symmetrize_pairs(
        links, ("src", "dst"), ("src_sends", "dst_sends"), ("src_gets", "dst_gets")
    )
    vertex_weights = symmetric_links.selectExpr(
        "src AS vertex", "n_vertices", "src_sends AS sends", "src_gets AS gets"
    ).distinct()
    return traversal.compute_weighted_credits(
        links, materialize(vertex_weights)
    ).select("src.id", "dst.id", "credit")


def compute_link_flows(demands: DataFrame, graph: Networks) -> DataFrame:
    """Return partial sums of ``credit`` per link for ``demands`` (see :func:`build_demands`) on subgraphs of ``graph``."""
    flows = _compute_flows_in_tasks(demands.where(graph.fits_task))
    if graph.any_too_large:
        large_demands, n_large = materialize_counted(demands.where(~graph.fits_task))
        if n_large:
            flows = flows.union(_compute_flows_with_joins(large_demands))
    return flows
