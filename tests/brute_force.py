"""Brute-force reference implementations used to verify the operators."""

from bisect import bisect_left, bisect_right


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def find_connected_components(nodes, edges):
    """Return ``(node, minimum node in its component, component size)`` for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(group): min(group)
        for group in {id(g): g for g in components.values()}.values()
    }
    return [
        (node, min_nodes[id(group)], len(group)) for node, group in components.items()
    ]


def area_under_roc(positives, negatives):
    negatives = sorted(negatives)
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))
