"""Single-machine reference implementations of the distributed operators."""

import hashlib
from collections import Counter


def merkle_root(nodes):
    while len(nodes) > 1:
        nodes = nodes + nodes[-1:] * (len(nodes) % 2)
        pairs = (a + b for a, b in zip(nodes[::2], nodes[1::2]))
        nodes = [
            hashlib.sha256(hashlib.sha256(pair).digest()).digest() for pair in pairs
        ]
    return nodes[0]


def compute_hop_counts(start_nodes, edges):
    hops, frontier, distance = {}, set(start_nodes), 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            target for source, target in edges if source in frontier
        } - hops.keys()
        distance += 1
    return hops


def components(edges):
    undirected_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    labels = {}
    for node in sorted({a for a, _ in undirected_edges}):
        if node not in labels:
            labels |= dict.fromkeys(compute_hop_counts([node], undirected_edges), node)
    return labels


def path_to_root(node, parents):
    """Return the path from a node to its root, including both."""
    path = [node]
    while parents[path[-1]] is not None:
        path.append(parents[path[-1]])
    return path


def pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degrees[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degrees[source]
        scores = next_scores
    return scores
