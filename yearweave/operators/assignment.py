"""Compute a minimum-cost, maximum-cardinality bipartite matching of names to choices.

Names are solved in independent clusters, starting with one cluster per name. No assignment can
improve on the combined cluster solutions, so their union is optimal once no two clusters select the
same choice. Conflicting clusters are merged and solved again. As a result, a task only holds names
that actually compete for a choice, rather than all names that share a candidate.

A name left unmatched by a cluster's optimal solution is not needed in the optimal solution of any
superset either, because matchings have the substitutes property (Kelso and Crawford, 1982). It is
pruned permanently, so contention for a hot choice shrinks over successive rounds of small merges.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearweave.operators.balance import lookup, top_n_per_key
from yearweave.workspace import materialize

# Approximate bucket size when merging clusters that selected the same choice.
HEAT_SIZE = 256


def solve_min_cost_assignment(options: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the options in an optimal assignment, solving each `group` independently.

    Each option is a unique (`name`, `choice`) pair with a non-negative integer `cost`. Nulls are
    not allowed. Ties between equally good assignments are broken deterministically, regardless of
    partitioning.
    """
    name_keys = [*group, "name"]
    cluster_keys = [*group, "cluster"]
    cheapest_df = top_n_per_key(options, name_keys, ["cost", "choice"]).drop("place")
    assigned_df = materialize(cheapest_df.withColumn("cluster", F.col("name")))
    while (merges_df := _find_cluster_merges(assigned_df, group)) is not None:
        members_df = assigned_df.join(merges_df, cluster_keys).select(
            *name_keys, F.col("into").alias("cluster")
        )
        candidates_df = options.join(members_df, name_keys)
        solved_df = candidates_df.groupBy(*cluster_keys).applyInPandas(
            _solve_cluster, candidates_df.schema
        )
        assigned_df = materialize(
            assigned_df.join(merges_df, cluster_keys, "left_anti").unionByName(
                solved_df
            )
        )
    return assigned_df.select(options.columns)


def solve_min_cost_matching(costs: Sequence[Mapping[int, int]]) -> dict[int, int]:
    """Return the optimal choice for each matched name, given `costs[name][choice]` (zero-based).

    Names are added one at a time along the shortest augmenting path, as in the Hungarian algorithm.
    Each name also has its own dummy choice, costlier than any assignment, that leaves it unmatched.
    """
    unmatched_cost = 1 + sum(max(name_costs.values()) for name_costs in costs)
    costs = [
        {**name_costs, -1 - name: unmatched_cost}
        for name, name_costs in enumerate(costs)
    ]
    potentials = defaultdict(int)
    name_by_choice = {}
    choice_by_name = {}
    for source in range(len(costs)):
        heap = []
        visited = {}
        current_name = source
        base_cost = 0
        while True:
            for option, cost in costs[current_name].items():
                heap_entry = (
                    base_cost + cost + potentials[option],
                    option in name_by_choice,
                    option,
                    current_name,
                )
                heapq.heappush(heap, heap_entry)
            while heap[0][2] in visited:
                heapq.heappop(heap)
            path_cost, is_matched, choice, predecessor = heapq.heappop(heap)
            visited[choice] = path_cost, predecessor
            if not is_matched:
                break
            current_name = name_by_choice[choice]
            base_cost = path_cost - costs[current_name][choice] - potentials[choice]
        for option, (distance, _) in visited.items():
            potentials[option] += path_cost - distance
        while choice is not None:
            predecessor = name_by_choice[choice] = visited[choice][1]
            choice_by_name[predecessor], choice = choice, choice_by_name.get(
                predecessor
            )
    return {name: choice for name, choice in choice_by_name.items() if choice >= 0}


def _find_cluster_merges(taken: DataFrame, group: Sequence[str]) -> DataFrame | None:
    """Map each conflicting `cluster` to the lowest one it merges `into`; None if no conflicts."""
    choice_keys = [*group, "choice"]
    conflicts_df = materialize(taken.groupBy(*choice_keys).count().where("count > 1"))
    if conflicts_df.isEmpty():
        return None
    bucket = F.pmod(F.xxhash64("cluster", "count"), F.ceil(F.col("count") / HEAT_SIZE))
    min_cluster = F.min("cluster").over(Window.partitionBy(*choice_keys, bucket))
    targets_df = lookup(
        taken, conflicts_df, choice_keys, "inner", counts="count"
    ).withColumn("into", min_cluster)
    return materialize(
        targets_df.groupBy(*group, "cluster").agg(F.min("into").alias("into"))
    )


def _solve_cluster(options: pd.DataFrame) -> pd.DataFrame:
    names, choices = (
        pd.factorize(options[column], sort=True)[0] for column in ("name", "choice")
    )
    costs = [{} for _ in range(names.max() + 1)]
    for name, choice, cost in zip(
        names.tolist(), choices.tolist(), options["cost"].tolist()
    ):
        costs[name][choice] = cost
    return options[
        pd.Series(names).map(solve_min_cost_matching(costs)).to_numpy() == choices
    ]
