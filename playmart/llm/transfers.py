"""Plan minimum-cost byte transfers from shards of given sizes to shards of given capacities.

This is solved as a minimum-cost flow problem. Nodes represent shards and zones, so the size of the
network is independent of the data volume.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

_SOURCE, _SINK = "source", "sink"


@dataclass(frozen=True, order=True)
class Transfer:
    """``size`` bytes assigned from an old shard to a new one. No data moves if the ids match."""

    source: int
    target: int
    size: int


@dataclass(frozen=True)
class Placement:
    """Shard-to-zone mapping. Moving a byte costs 1 within a zone and ``cross_zone_cost`` across."""

    zones: Mapping[int, str] = field(default_factory=dict)
    cross_zone_cost: int = 10

    def zone(self, shard: int) -> str:
        return self.zones.get(shard, "")


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    placement: Placement = Placement(),
) -> list[Transfer]:
    """Assign every byte of the old shards to a new shard, minimizing the total transfer cost."""
    total_bytes = sum(sizes.values())
    if sum(capacities) < total_bytes:
        raise ValueError(
            f"{total_bytes} bytes do not fit a capacity of {sum(capacities)}"
        )
    network, get_zone = _FlowNetwork(), placement.zone
    for shard, size in sizes.items():
        network.connect(_SOURCE, ("old", shard), size, 0)
        network.connect(("old", shard), ("leaving", get_zone(shard)), total_bytes, 0)
        if shard < len(capacities):
            network.connect(("old", shard), ("new", shard), total_bytes, 0)
    for shard, capacity in enumerate(capacities):
        network.connect(("arriving", get_zone(shard)), ("new", shard), total_bytes, 0)
        network.connect(("new", shard), _SINK, capacity, 0)
    for source_zone, target_zone in product(
        sorted({"", *placement.zones.values()}), repeat=2
    ):
        cost = 1 if source_zone == target_zone else placement.cross_zone_cost
        network.connect(
            ("leaving", source_zone), ("arriving", target_zone), total_bytes, cost
        )

    network.saturate()
    return sorted(
        Transfer(path[1][1], path[-2][1], size) for path, size in network.flow_paths()
    )


class _FlowNetwork:
    """A flow network with no antiparallel edges, solved by successive shortest paths."""

    def __init__(self) -> None:
        self._room: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
        self._cost: dict[tuple[Hashable, Hashable], int] = {}
        self._edges: list[tuple[Hashable, Hashable]] = []

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        self._room[tail][head], self._room[head][tail] = capacity, 0
        self._cost[tail, head], self._cost[head, tail] = cost, -cost
        self._edges.append((tail, head))

    def saturate(self) -> None:
        """Augment along all shortest paths until none remain, in one pass per cost, not per path."""
        while paths := _decompose_flow(self._cheapest_edges()):
            for path, amount in paths:
                for tail, head in zip(path, path[1:]):
                    self._room[tail][head] -= amount
                    self._room[head][tail] += amount

    def flow_paths(self) -> list[tuple[list, int]]:
        flow: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
        for tail, head in self._edges:
            if self._room[head][tail]:
                flow[tail][head] = self._room[head][tail]
        return _decompose_flow(flow)

    def _cheapest_edges(self) -> dict[Hashable, dict[Hashable, int]]:
        """Return the residual edges on shortest paths, using Bellman-Ford.

        Breaking ties by hop count keeps the result acyclic.
        """
        distance = {_SOURCE: (0, 0)}
        queue = deque([(_SOURCE, (0, 0))])

        def distance_via(tail: Hashable, head: Hashable) -> tuple[int, int]:
            return distance[tail][0] + self._cost[tail, head], distance[tail][1] + 1

        while queue:
            tail, queued_distance = queue.popleft()
            if queued_distance != distance[tail]:
                continue
            for head, residual in self._room[tail].items():
                if residual and distance_via(tail, head) < distance.get(
                    head, (math.inf,)
                ):
                    distance[head] = distance_via(tail, head)
                    queue.append((head, distance[head]))
        return {
            tail: {
                head: residual
                for head, residual in self._room[tail].items()
                if residual and distance_via(tail, head) == distance[head]
            }
            for tail in distance
        }


def _decompose_flow(
    edges: dict[Hashable, dict[Hashable, int]],
) -> list[tuple[list, int]]:
    """Decompose an acyclic network into source-to-sink (path, flow) pairs. Mutates ``edges``."""
    paths, path = [], [_SOURCE]
    while path:
        if path[-1] == _SINK:
            path_edges = list(zip(path, path[1:]))
            bottleneck = min(edges[tail][head] for tail, head in path_edges)
            for tail, head in path_edges:
                edges[tail][head] -= bottleneck
                if not edges[tail][head]:
                    edges[tail].popitem()
            paths.append((path, bottleneck))
            path = [_SOURCE]
        elif edges.get(path[-1]):
            path.append(next(reversed(edges[path[-1]])))
        else:
            path.pop()
            if path:
                edges[path[-1]].popitem()
    return paths
