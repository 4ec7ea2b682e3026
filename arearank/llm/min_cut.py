"""Two-way labelling of a small graph at the least cost."""

from __future__ import annotations

from collections import deque


def cheapest_labels(keep: list[int], drop: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """True for each node that is kept. ``keep`` and ``drop`` are the costs of either label,
    ``links`` are pairs of nodes with the cost of giving them different ones. Costs are
    non-negative. Of equally cheap labellings, the one that keeps most.

    The labels are the two sides of a minimum cut: flow is pushed from the source to the
    sink by shortest paths until none is left, and what can still reach the sink is dropped.
    """
    n = len(keep)
    source, sink = n, n + 1
    room: list[dict[int, int]] = [{} for _ in range(n + 2)]

    def add(a: int, b: int, forth: int, back: int) -> None:
        room[a][b] = room[a].get(b, 0) + forth
        room[b][a] = room[b].get(a, 0) + back

    for node in range(n):
        both = min(keep[node], drop[node])  # passes straight through
        add(source, node, drop[node] - both, 0)
        add(node, sink, keep[node] - both, 0)
    for a, b, cost in links:
        add(a, b, cost, cost)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue and sink not in level:
            a = queue.popleft()
            for b, left in room[a].items():
                if left and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            break
        path, ways = [source], {source: iter(list(room[source]))}
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(k for k, (x, y) in enumerate(steps) if not room[x][y])
                del path[full + 1 :]
                continue
            for b in ways[a]:
                if room[a][b] and level.get(b) == level[a] + 1:
                    ways.setdefault(b, iter(list(room[b])))
                    path.append(b)
                    break
            else:
                path.pop()
    dropped, queue = {sink}, deque([sink])
    while queue:
        b = queue.popleft()
        for a in room[b]:
            if a not in dropped and room[a][b]:
                dropped.add(a)
                queue.append(a)
    return [node not in dropped for node in range(n)]
