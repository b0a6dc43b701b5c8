"""NumPy graph kernels that run within one task, on a connected component whose size the caller has checked.

Vertices are indexed in id order, and links are given as ``src`` and ``dst`` arrays of those indices.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on (sources * links) per BFS batch, which bounds memory use.
_STEPS_PER_SEARCH = 250_000
# Up to this value of (vertices * links), recomputing a component's scores is faster than an incremental update.
FULL_RESCORE_MAX_STEPS = 30_000


def encode_links(links: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids and the indices of each link's ``src`` and ``dst``."""
    ids = pa.chunked_array(links["src"].chunks + links["dst"].chunks).unique().sort()
    return ids, encode_vertices(links["src"], ids), encode_vertices(links["dst"], ids)


def encode_vertices(vertices: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    """Return the indices of ``vertices`` in ``ids``."""
    return pc.index_in(vertices, ids).to_numpy().astype(np.intp)


def label_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of the ``n`` vertices with the lowest vertex index in its connected component."""
    label = np.arange(n)
    while (label[src] != label[dst]).any():
        endpoint_labels = label[src], label[dst]
        np.minimum.at(label, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels))
        while (label[label] != label).any():
            label = label[label]
    return label


class BfsBatch(NamedTuple):
    """Breadth-first search results for a batch of sources. Cell ``i * n + v`` is vertex ``v`` for source ``i``.

    Each entry in ``levels`` holds one level of the shortest-path DAG: parent cells, child cells and link indices.
    """

    sources: np.ndarray
    distance: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def path_counts(self, dtype: type = np.float64) -> np.ndarray:
        """Return the number of shortest paths to each cell."""
        n_paths = (self.distance == 0).astype(dtype)
        for parent, child, _ in self.levels:
            np.add.at(n_paths, child, n_paths[parent])
        return n_paths

    def above_sources(self) -> Self:
        """Return a copy restricted to the paths on which the source has the lowest vertex index."""
        n = len(self.distance) // len(self.sources)
        is_above_source = (np.arange(n) > self.sources[:, None]).ravel()
        return self._replace(
            levels=[
                tuple(array[is_above_source[level[1]]] for array in level)
                for level in self.levels
            ]
        )

    def credits(
        self, n_links: int, demand: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed fractions of shortest paths through each link and each cell (Brandes, 2001).

        The paths to a cell have a total weight equal to its ``demand``, which defaults to 1.
        """
        n_paths = self.path_counts()
        link_credits = np.zeros(n_links)
        cell_credits = np.zeros(len(self.distance))
        for parent, child, link in reversed(self.levels):
            credit = (
                ((1 if demand is None else demand[child]) + cell_credits[child])
                * n_paths[parent]
                / n_paths[child]
            )
            np.add.at(cell_credits, parent, credit)
            np.add.at(link_credits, link, credit)
        return link_credits, cell_credits * (self.distance > 0)


def iter_bfs_batches(
    n: int, src: np.ndarray, dst: np.ndarray, sources: np.ndarray, pruned: bool = False
) -> Iterator[BfsBatch]:
    """Run a breadth-first search from each of ``sources``, yielding the results in batches of bounded size.

    If ``pruned`` is set, a search stops once all its paths have visited a vertex with a lower index than its source.
    """
    tails = np.concatenate([src, dst])
    heads = np.concatenate([dst, src])
    arc_order = np.argsort(tails, kind="stable")
    head_offset = (heads - tails)[arc_order]
    arc_link = arc_order % len(src)
    degree = np.bincount(tails, minlength=n)
    arcs_end = degree.cumsum()
    batch_size = max(1, _STEPS_PER_SEARCH // len(src))
    for start in range(0, len(sources), batch_size):
        batch = sources[start : start + batch_size]
        frontier = np.arange(len(batch)) * n + batch
        distance = np.full(len(batch) * n, -1, np.int32)
        discovered_by = np.empty(len(batch) * n, np.intp)
        levels = []
        has_unpruned_path = np.zeros(len(batch) * n, bool)
        has_unpruned_path[frontier] = True
        while len(frontier):
            distance[frontier] = len(levels)
            vertex = frontier % n
            fan_out = degree[vertex]
            parent = frontier.repeat(fan_out)
            arc = np.arange(len(parent)) + (arcs_end[vertex] - fan_out.cumsum()).repeat(
                fan_out
            )
            child = parent + head_offset[arc]
            (unvisited,) = (distance[child] < 0).nonzero()
            child = child[unvisited]
            levels.append((parent[unvisited], child, arc_link[arc[unvisited]]))
            discovered_by[child] = unvisited
            frontier = child[discovered_by[child] == unvisited]
            if pruned:
                has_unpruned_path[
                    child[
                        has_unpruned_path[parent[unvisited]]
                        & (child % n > batch[child // n])
                    ]
                ] = True
                frontier = frontier[
                    np.isin(frontier // n, frontier[has_unpruned_path[frontier]] // n)
                ]
        yield BfsBatch(batch, distance, levels)


def build_path_table(ids: pa.Array, batches: Iterable[BfsBatch]) -> pa.Table:
    """Build a table of ``distance`` and ``n_paths`` per ``source_id`` and ``target_id`` from BFS ``batches``."""
    chunks = [np.empty((4, 0), np.int64)]
    for batch in batches:
        if batch.path_counts().max() >= 2**63:
            raise OverflowError("more shortest paths than a bigint can count")
        n_paths = batch.path_counts(np.int64)
        (cells,) = ((batch.distance > 0) & (n_paths > 0)).nonzero()
        source, target = np.divmod(cells, len(ids))
        chunks.append(
            np.stack(
                [batch.sources[source], target, batch.distance[cells], n_paths[cells]]
            )
        )
    source, target, distance, n_paths = np.hstack(chunks)
    columns = [ids.take(source), ids.take(target), distance.astype(np.int32), n_paths]
    return pa.table(columns, names=["source_id", "target_id", "distance", "n_paths"])


def compute_link_credits(
    n: int,
    src: np.ndarray,
    dst: np.ndarray,
    sources: np.ndarray,
    source_weights: np.ndarray | None = None,
    target_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum, for each link, the fractions of shortest paths from ``sources`` that use it.

    If weights are given, each pair is weighted by the product of its ``source_weights`` and ``target_weights`` entries.
    """
    total = np.zeros(len(src))
    for batch in iter_bfs_batches(n, src, dst, sources) if len(src) else ():
        total += batch.credits(
            len(src),
            (
                None
                if source_weights is None
                else np.outer(source_weights[batch.sources], target_weights).ravel()
            ),
        )[0]
    return total


def find_blocks(
    n: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the blocks (biconnected components) of a connected graph.

    Returns, for each link, the first link of its block, the block's vertex count and the weights of both endpoints.
    Uses the same algorithm as :mod:`~patronlens.operators.graph.blocks`.
    """
    ((_, depth, levels),) = iter_bfs_batches(n, src, dst, np.zeros(1, np.intp))
    parent = np.zeros(n, np.intp)
    subtree_size = np.ones(n, np.int64)
    for level_parents, children, _ in reversed(levels):
        parent[children] = level_parents
        children = np.unique(children)
        np.add.at(subtree_size, parent[children], subtree_size[children])
    deeper, shallower = np.where(depth[src] > depth[dst], [src, dst], [dst, src])
    non_tree_links = np.stack([deeper, shallower])[:, parent[deeper] != shallower]
    is_cross_level = depth[non_tree_links[0]] > depth[non_tree_links[1]]
    merge_with_parent = np.zeros(n, bool)
    merge_with_parent[non_tree_links[0, is_cross_level]] = True
    level_pairs = np.stack(
        [
            np.where(is_cross_level, parent[non_tree_links[0]], non_tree_links[0]),
            non_tree_links[1],
        ]
    )
    while (
        level_pairs := level_pairs[:, parent[level_pairs[0]] != parent[level_pairs[1]]]
    ).size:
        merge_with_parent[level_pairs] = True
        level_pairs = np.stack(
            np.divmod(np.unique(parent[level_pairs[0]] * n + parent[level_pairs[1]]), n)
        )
    label = label_components(
        n,
        *np.hstack(
            [
                non_tree_links,
                [np.flatnonzero(merge_with_parent), parent[merge_with_parent]],
            ]
        ),
    )

    block = label[deeper]
    in_parent_block = label[1:] == label[parent[1:]]
    vertex_weight = subtree_size.copy()
    root_weight = np.full(n, n)
    np.subtract.at(
        vertex_weight, parent[1:][in_parent_block], subtree_size[1:][in_parent_block]
    )
    np.subtract.at(
        root_weight, label[1:][~in_parent_block], subtree_size[1:][~in_parent_block]
    )
    _, first_link, block_index = np.unique(
        block, return_index=True, return_inverse=True
    )
    endpoints = np.stack([src, dst])
    return (
        first_link[block_index],
        np.bincount(label)[block] + 1,
        np.where(
            label[endpoints] == block, vertex_weight[endpoints], root_weight[block]
        ),
    )


def _reindex_subgraph(
    src: np.ndarray, dst: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Reindex the vertices of the given links from zero, returning the vertex count and the new endpoints."""
    vertices, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    return len(vertices), endpoints[: len(src)], endpoints[len(src) :]


def compute_link_betweenness(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Compute the betweenness of each link in a connected graph, restricting each BFS to one block."""
    block, n_vertices, weights = find_blocks(n, src, dst)
    scores = weights.prod(axis=0).astype(float)
    link_order = np.argsort(block)
    link_order = link_order[n_vertices[link_order] > 2]
    for links in filter(
        len, np.split(link_order, np.flatnonzero(np.diff(block[link_order])) + 1)
    ):
        size, sub_src, sub_dst = _reindex_subgraph(src[links], dst[links])
        vertex_weight = np.zeros(size)
        vertex_weight[sub_src], vertex_weight[sub_dst] = weights[:, links]
        scores[links] = compute_link_credits(
            size, sub_src, sub_dst, np.arange(size), vertex_weight / 2, vertex_weight
        )
    return scores


def compute_betweenness_delta(
    n: int, src: np.ndarray, dst: np.ndarray, is_cut: np.ndarray
) -> np.ndarray:
    """Compute the change in betweenness of a connected graph's remaining links when one link is removed.

    Uses the same algorithm as :mod:`~patronlens.operators.graph.decremental`.
    """
    block, _, weights = find_blocks(n, src, dst)
    delta = np.zeros(len(src))
    links = np.flatnonzero(block == block[is_cut])
    if len(links) == 1:
        endpoints = np.append(src[is_cut], dst[is_cut])
        source_weights = np.zeros(n)
        source_weights[endpoints] = -weights[::-1, is_cut].ravel()
        delta[~is_cut] = compute_link_credits(
            n, src[~is_cut], dst[~is_cut], endpoints, source_weights, np.ones(n)
        )
        return delta
    (n, src, dst), is_cut = _reindex_subgraph(src[links], dst[links]), is_cut[links]
    vertex_weight = np.zeros(n)
    vertex_weight[src], vertex_weight[dst] = weights[:, links]
    distances = np.concatenate(
        [
            batch.distance
            for batch in iter_bfs_batches(
                n, src, dst, np.append(src[is_cut], dst[is_cut])
            )
        ]
    )
    smaller_side, larger_side = sorted(
        [distances[:n] < distances[n:], distances[:n] > distances[n:]],
        key=np.count_nonzero,
    )
    demand = np.flatnonzero(smaller_side), vertex_weight, vertex_weight * larger_side
    delta[links] -= compute_link_credits(n, src, dst, *demand)
    delta[links[~is_cut]] += compute_link_credits(
        n, src[~is_cut], dst[~is_cut], *demand
    )
    return delta


def iter_girvan_newman_cuts(
    n: int, src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple[int, float, np.ndarray]]:
    """Repeatedly remove the link with the highest betweenness, breaking ties at six decimals by lowest index.

    Yields the link, its betweenness and the result of :func:`label_components` after its removal. Scores are
    updated only for the component that contained the link.
    """
    scores = np.zeros(len(src))
    component = label_components(n, src, dst)
    is_active = np.ones(len(src), bool)

    def update_scores(links: np.ndarray) -> None:
        """Update the scores of one component. ``links`` includes the link that was just removed, if any."""
        (size, sub_src, sub_dst), sub_active = (
            _reindex_subgraph(src[links], dst[links]),
            is_active[links],
        )
        if size * len(links) <= FULL_RESCORE_MAX_STEPS:
            scores[links[sub_active]] = (
                compute_link_credits(
                    size, sub_src[sub_active], sub_dst[sub_active], np.arange(size)
                )
                / 2
            )
        elif sub_active.all():
            scores[links] = compute_link_betweenness(size, sub_src, sub_dst)
        else:
            scores[links] += compute_betweenness_delta(
                size, sub_src, sub_dst, ~sub_active
            )

    for component_id in np.unique(component[src]):
        update_scores(np.flatnonzero(component[src] == component_id))
    while is_active.any():
        cut = int(np.argmax(np.floor(scores * 1e6 + 0.5) * is_active))
        stale_links = np.flatnonzero(
            is_active & (component[src] == component[src[cut]])
        )
        is_active[cut] = False
        component = label_components(n, src[is_active], dst[is_active])
        yield cut, float(scores[cut]), component
        update_scores(stale_links)
