"""Brute-force reference implementations in exact arithmetic, used to validate the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from fractions import Fraction
from hashlib import md5
from itertools import combinations

Edge = tuple[str, str]


def group_into_sets(rows: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    sets = defaultdict(set)
    for key, value in rows:
        sets[key].add(value)
    return sets


def count_frequent_itemsets(
    rows: Iterable[tuple[str, str]], min_support: int
) -> list[tuple[list[str], int]]:
    """Return each itemset in the (basket, item) rows that meets ``min_support``, with its support count."""
    baskets_by_item = group_into_sets((item, basket) for basket, item in rows)
    frequent = [
        ([item], baskets)
        for item, baskets in baskets_by_item.items()
        if len(baskets) >= min_support
    ]
    for items, baskets in frequent:
        for item in baskets_by_item:
            if item > items[-1] and len(baskets & baskets_by_item[item]) >= min_support:
                frequent.append(([*items, item], baskets & baskets_by_item[item]))
    return [(items, len(baskets)) for items, baskets in frequent]


def compute_jaccard_pairs(
    rows: Iterable[tuple[str, str]],
) -> list[tuple[str, str, int, float]]:
    sets = group_into_sets(rows)
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


def build_edges_by_row_count(
    rows: Collection[tuple[str, str]], threshold: int
) -> list[Edge]:
    cooccurrences = Counter(
        (a, b) for a, key_a in rows for b, key_b in rows if a < b and key_a == key_b
    )
    return [edge for edge, n in cooccurrences.items() if n >= threshold]


def all_shortest_paths(edges: Iterable[Edge]) -> Iterator[list[list[str]]]:
    """Yield all shortest paths for each ordered pair of connected vertices, including self-pairs."""
    neighbours = group_into_sets(
        [pair for edge in edges for pair in (edge, edge[::-1])]
    )
    for source in neighbours:
        frontier, visited = {source: [[source]]}, set()
        while frontier:
            yield from frontier.values()
            visited |= frontier.keys()
            next_frontier = defaultdict(list)
            for vertex, paths in frontier.items():
                for neighbour in neighbours[vertex] - visited:
                    next_frontier[neighbour] += [[*path, neighbour] for path in paths]
            frontier = next_frontier


def path_counts(edges: Iterable[Edge]) -> list[tuple[str, str, int, int]]:
    """Return the distance and shortest-path count for each ordered pair of connected vertices."""
    counts = ((paths[0], len(paths)) for paths in all_shortest_paths(edges))
    return [
        (path[0], path[-1], len(path) - 1, n_paths)
        for path, n_paths in counts
        if len(path) > 1
    ]


def compute_sampled_centrality(
    edges: list[Edge], n_sources: int
) -> list[tuple[str, float, float]]:
    """Estimate vertex closeness and betweenness, sampling each component's sources by lowest MD5 digest."""
    groups = group_into_sets(
        (label, vertex) for vertex, label in components(ends(edges), edges).items()
    ).values()
    samples = (
        (
            group,
            sorted(group, key=lambda vertex: md5(vertex.encode()).digest())[:n_sources],
        )
        for group in groups
    )
    scale = {
        source: len(group) / len(sources)
        for group, sources in samples
        for source in sources
    }
    distances = defaultdict(list)
    betweenness_scores = defaultdict(float)
    for paths in all_shortest_paths(edges):
        source, *rest = paths[0]
        if source in scale and rest:
            distances[rest[-1]].append(len(rest))
            for vertex in (vertex for path in paths for vertex in path[1:-1]):
                betweenness_scores[vertex] += scale[source] / len(paths) / 2
    return [
        (vertex, len(lengths) / sum(lengths), betweenness_scores[vertex])
        for vertex, lengths in distances.items()
    ]


def betweenness(edges: Iterable[Edge]) -> dict[Edge, Fraction]:
    traversals = Counter()
    for paths in all_shortest_paths(edges):
        traversals.update(
            (edge, len(paths))
            for path in paths
            for edge in zip(path, path[1:], strict=False)
        )
    scores = defaultdict(Fraction)
    for (edge, n_paths), n_traversals in traversals.items():
        if edge[0] < edge[1]:
            scores[edge] += Fraction(n_traversals, n_paths)
    return scores


def components(vertices: Iterable[str], edges: Iterable[Edge]) -> dict[str, str]:
    """Map each vertex to the smallest vertex in its connected component."""
    groups = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return {vertex: min(group) for vertex, group in groups.items()}


def ends(edges: Iterable[Edge]) -> list[str]:
    return [vertex for edge in edges for vertex in edge]


def compute_modularity(
    edges: list[Edge], labels: dict[str, str], m: int | None = None
) -> Fraction:
    m = m or len(edges)
    n_internal_edges = sum(labels[a] == labels[b] for a, b in edges)
    degrees = Counter(labels[vertex] for vertex in ends(edges))
    return Fraction(n_internal_edges, m) - sum(
        Fraction(degree, 2 * m) ** 2 for degree in degrees.values()
    )


def cuts(
    edges: list[Edge], max_cuts: int
) -> Iterator[tuple[Edge, Fraction, dict[str, str]]]:
    """Yield each edge removed by Girvan-Newman, with its betweenness and the resulting partition."""
    remaining = set(edges)
    for _ in range(min(max_cuts, len(edges))):
        neg_score, edge = min(
            (-score, edge) for edge, score in betweenness(remaining).items()
        )
        remaining.remove(edge)
        yield edge, -neg_score, components(ends(edges), remaining)


def find_best_partition(
    edges: list[Edge], max_cuts: int, include_uncut: bool
) -> dict[str, str]:
    partitions = [components(ends(edges), edges)] if include_uncut else []
    partitions += [labels for _, _, labels in cuts(edges, max_cuts)]
    return max(
        reversed(partitions), key=lambda labels: compute_modularity(edges, labels)
    )


def propagate_labels(edges: list[Edge], iterations: int) -> dict[str, str]:
    neighbourhoods = group_into_sets(
        pair for a, b in edges for pair in ((a, a), (a, b), (b, a), (b, b))
    )
    labels = {vertex: vertex for vertex in neighbourhoods}
    for _ in range(iterations):
        votes = {
            vertex: Counter(labels[member] for member in members)
            for vertex, members in neighbourhoods.items()
        }
        labels = {
            vertex: min((-n, label) for label, n in counts.items())[1]
            for vertex, counts in votes.items()
        }
    return labels


def _get_components_after_removal(edges: list[Edge]) -> dict[str, dict[str, str]]:
    """For each vertex, return the component labels of the rest of its component after removing it."""
    labels = components(ends(edges), edges)
    remaining = {
        removed: {v for v in labels if labels[v] == labels[removed]} - {removed}
        for removed in labels
    }
    return {
        v: components(rest, [edge for edge in edges if set(edge) <= rest])
        for v, rest in remaining.items()
    }


def blocks(edges: list[Edge]) -> list[tuple]:
    """Return each edge with its component, block ID, block size and endpoint weights.

    A block is a biconnected component: removing a single vertex cannot disconnect it.
    """
    labels = components(ends(edges), edges)
    subcomponents = _get_components_after_removal(edges)
    rows = []

    def get_subcomponent(edge: Edge, removed: str) -> str | None:
        return subcomponents[removed].get(edge[edge[0] == removed])

    for edge in edges:
        block = [
            e
            for e in edges
            if all(
                get_subcomponent(edge, v) == get_subcomponent(e, v)
                for v in subcomponents
            )
        ]
        weights = [
            1
            + sum(
                label != get_subcomponent(edge, v)
                for label in subcomponents[v].values()
            )
            for v in edge
        ]
        rows.append(
            (
                labels[edge[0]],
                *edge,
                *min(block),
                len(set(ends(block))),
                len(block),
                *weights,
            )
        )
    return rows


def find_cut_vertices(edges: list[Edge]) -> list[tuple]:
    """Return each cut vertex with its component and counts of the subcomponents, vertices and pairs it separates."""
    labels, rows = components(ends(edges), edges), []
    for removed, new_labels in _get_components_after_removal(edges).items():
        sizes = Counter(new_labels.values())
        n_pairs = sum(a != b for a, b in combinations(new_labels.values(), 2))
        if n_pairs:
            rows.append(
                (
                    removed,
                    labels[removed],
                    len(sizes),
                    len(new_labels) - max(sizes.values()),
                    n_pairs,
                )
            )
    return rows


def compute_recommendations(
    history: Collection[tuple[str, str]], k: int
) -> list[tuple[str, str, int, str]]:
    """Return each recommender's top ``k`` businesses per user as (recommender, user, rank, business) rows."""
    raters = group_into_sets(pair[::-1] for pair in history)
    rows = []
    for user, rated in group_into_sets(history).items():
        popularity = {
            item: len(users) for item, users in raters.items() if item not in rated
        }
        similarity = {
            item: max(
                Fraction(
                    len(raters[item] & raters[seen]), len(raters[item] | raters[seen])
                )
                for seen in rated
            )
            for item in popularity
        }
        for name, scores in (("popular", popularity), ("similar", similarity)):
            top_k = sorted(
                (-score, business) for business, score in scores.items() if score
            )[:k]
            rows += [
                (name, user, rank, business)
                for rank, (_, business) in enumerate(top_k, 1)
            ]
    return rows
