"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_nodes_by_label(
    node_labels: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the sets of nodes that share a label."""
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def page_rank(
    edges: set[tuple[str, str]], iterations: int, damping: float = 0.85
) -> list[tuple[str, int, float]]:
    """Return (node, in-degree, PageRank score) for each node."""
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degree)) / len(nodes)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return [(node, in_degree[node], scores[node]) for node in nodes]


def one_edit_apart(left: str, right: str) -> bool:
    """Return whether the strings differ by exactly one code point insertion, deletion or substitution."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
