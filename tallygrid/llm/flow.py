"""Minimum-cost flow, for networks with a few nodes and arcs per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Arc:
    """An arc with residual capacity `room` and a per-unit `cost`. `reverse` cancels its flow."""

    head: Hashable
    room: float
    cost: int
    reverse: "Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        return self.reverse.room


class FlowNetwork:
    """A primal-dual solver that saturates all shortest paths before trying costlier ones."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: float = math.inf, cost: int = 0
    ) -> Arc:
        forward = Arc(head, capacity, cost)
        backward = Arc(tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._arcs[tail].append(forward)
        self._arcs[head].append(backward)
        return forward

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Send the maximum flow from `source` to `sink` at minimum total cost."""
        while sink in (admissible_arcs := self._cheapest_arcs(source)):
            self._fill(admissible_arcs, source, sink)

    def _cheapest_arcs(self, source: Hashable) -> dict[Hashable, list[Arc]]:
        """Return the arcs on minimum-cost paths. Breaking ties by hop count keeps them acyclic."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for arc in self._arcs[node]:
                if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                    arc.head, (math.inf, 0)
                ):
                    distances[arc.head] = (cost + arc.cost, hops + 1)
                    queue.append(arc.head)
        return {
            node: [
                arc
                for arc in reversed(self._arcs[node])
                if arc.room and distances[arc.head] == (cost + arc.cost, hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }

    @staticmethod
    def _fill(
        arcs: dict[Hashable, list[Arc]], source: Hashable, sink: Hashable
    ) -> None:
        path: list[Arc] = []
        while arcs[source]:
            node = path[-1].head if path else source
            if node == sink:
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.reverse.room += bottleneck
                path.clear()
            elif not arcs[node]:
                arcs[path.pop().reverse.head].pop()
            elif arcs[node][-1].room:
                path.append(arcs[node][-1])
            else:
                arcs[node].pop()
