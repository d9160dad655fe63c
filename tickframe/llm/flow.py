"""Plan the redistribution of bytes from old shards to new shard capacities as a minimum-cost flow.

The network has one node per shard, not per document. When move costs are uniform, its arcs are never materialized, so
time and memory scale with the number of shards rather than the number of shard pairs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new shard. They stay in place if ``old == new``."""

    old: int
    new: int
    n_bytes: int


def min_cost_flow(
    sizes: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> list[Transfer]:
    """Compute minimum-cost transfers by successive shortest paths, and return them sorted by shard.

    A byte that stays at the same shard index costs nothing. Moving one from ``i`` to ``j`` costs ``costs[i, j]``, which
    must be a positive integer. The default cost of 1 minimizes the number of bytes moved.
    """
    supply = np.array(sizes, np.int64)
    spare = np.array(capacities, np.int64)
    if supply.sum() > spare.sum() or (spare < 0).any():
        raise ValueError(f"Capacities of {spare.sum()} bytes can't hold {supply.sum()}")

    # Zero-cost paths are the shortest, so first keep as many bytes in place as possible.
    common_shards = np.arange(min(len(supply), len(spare)))
    retained = np.minimum(supply[common_shards], spare[common_shards])
    supply[common_shards] -= retained
    spare[common_shards] -= retained

    if costs is None:
        arcs = np.hstack(
            [(common_shards, common_shards, retained), _equal_cost_moves(supply, spare)]
        )
    else:
        flow = _solve_weighted_flow(retained, supply, spare, np.array(costs, float))
        arcs = np.vstack([*flow.nonzero(), flow[flow.nonzero()]])
    return sorted(Transfer(*arc) for arc in arcs.T.tolist() if arc[-1])


def _equal_cost_moves(
    supply: np.ndarray, spare: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source shards, target shards and byte counts of the moves when costs are uniform.

    Every direct move is a shortest path, so the remaining supply fills the spare capacity in shard order.
    """
    supply_ends = supply.cumsum()
    spare_ends = spare.cumsum()
    bounds = np.unique(
        np.concatenate([[0], supply_ends, spare_ends[spare_ends < supply.sum()]])
    )
    starts = bounds[:-1]
    return (
        supply_ends.searchsorted(starts, "right"),
        spare_ends.searchsorted(starts, "right"),
        np.diff(bounds),
    )


def _solve_weighted_flow(
    retained: np.ndarray, supply: np.ndarray, spare: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the flow matrix of byte counts, indexed by old and new shard.

    An augmenting path may reroute bytes that were ``retained`` in place or assigned earlier.
    """
    is_diagonal = np.eye(len(supply), len(spare), dtype=bool)
    if (
        costs.shape != is_diagonal.shape
        or (costs[~is_diagonal] < 1).any()
        or (costs % 1).any()
    ):
        raise ValueError("costs needs a positive integer for every old and new shard")
    costs[is_diagonal] = 0
    flow = np.zeros(costs.shape, np.int64)
    flow[is_diagonal] = retained

    # The cheapest moves are already shortest paths, so assign them greedily without a search.
    is_cheapest = costs == costs[~is_diagonal].min(initial=np.inf)
    for source in np.flatnonzero(supply):
        available = spare * is_cheapest[source]
        amounts = np.clip(
            supply[source] - (available.cumsum() - available), 0, available
        )
        flow[source] += amounts
        spare -= amounts
        supply[source] -= amounts.sum()

    while supply.any():
        sources, targets = _shortest_path(costs, flow, supply, spare)
        bottleneck = min(
            supply[sources[-1]], spare[targets[0]], *flow[sources[:-1], targets[1:]]
        )
        flow[sources, targets] += bottleneck
        flow[sources[:-1], targets[1:]] -= bottleneck
        supply[sources[-1]] -= bottleneck
        spare[targets[0]] -= bottleneck
    return flow


def _shortest_path(
    costs: np.ndarray, flow: np.ndarray, supply: np.ndarray, spare: np.ndarray
) -> tuple[list, list]:
    """Use Bellman-Ford to find the shortest path from any shard with remaining supply to one with spare capacity.

    Return the sources and targets of the path's forward arcs, in reverse order.
    """
    source_dist = np.where(supply > 0, 0.0, np.inf)
    target_dist = np.full(len(spare), np.inf)
    source_pred = np.full(len(supply), -1)
    target_pred = np.full(len(spare), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T
    while _relax(source_dist, costs, target_dist, target_pred):
        _relax(target_dist, reverse_costs, source_dist, source_pred)

    sources = []
    targets = []
    target = int(np.where(spare > 0, target_dist, np.inf).argmin())
    while target >= 0:
        targets.append(target)
        sources.append(target_pred[target])
        target = source_pred[sources[-1]]
    return sources, targets


def _relax(
    from_dist: np.ndarray,
    arc_costs: np.ndarray,
    to_dist: np.ndarray,
    predecessors: np.ndarray,
) -> bool:
    """Relax all arcs, updating ``to_dist`` and ``predecessors`` in place. Return whether any distance decreased."""
    new_dist = from_dist[:, None] + arc_costs
    is_shorter = new_dist.min(axis=0) < to_dist
    to_dist[is_shorter], predecessors[is_shorter] = (
        new_dist.min(axis=0)[is_shorter],
        new_dist.argmin(axis=0)[is_shorter],
    )
    return bool(is_shorter.any())
