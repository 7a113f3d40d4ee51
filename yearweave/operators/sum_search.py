"""Distributed subset-sum search: for each total, find the parts whose series add up to it.

A search group holds the totals (`is_whole`) and parts of one release for one combination of
`restated` and `merges`. Both are partitioned into blocks, and a tile combines one block of totals
with a few blocks of parts. A tile evaluates the subsets that draw on all of its part blocks, so
each subset is evaluated for a total in exactly one task and no task has to hold an entire group.

The search runs in materialized rounds. After each round, a total is assigned its best fit unless a
higher-priority fit uses one of the same entities. Totals that lose a conflict, and those for which
group-wide bounds do not rule out larger sums, are retried with a subset budget 1,000 times larger.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.operators import part_sums
from yearweave.operators.balance import top_n_per_key
from yearweave.operators.ordering import with_row_number
from yearweave.operators.part_sums import MatchCriteria
from yearweave.workspace import materialize, run_concurrently

BLOCK_PLACES = 64

# Subset budget per total in the first round, and the default budget for the last round.
FIRST_SETS, MAX_SETS = 10_000, 10_000_000
_BUDGET_GROWTH_FACTOR = 1_000

# Relative tolerances for values carried over unchanged and for slightly revised values.
CARRIED_OVER, _REVISED = 0.002, 0.02

# Maximum bias from restating an entire series, and maximum extra tolerance for revision scatter.
_MAX_BIAS, MAX_SCATTER = 0.1, 0.05

# With many candidate sums, some match loosely by chance, so a loose match needs nearly all cells to agree.
_LOOSE_SUM_SHARE = 0.9

_EXACT = MatchCriteria(CARRIED_OVER)
_BIASED = MatchCriteria(CARRIED_OVER, _MAX_BIAS)

_SEARCH_GROUP_KEYS = ["release_id", "restated", "merges"]
_PLACE_KEYS = ["release_id", "name"]
_FITS_SCHEMA = (
    "release_id long, merges boolean, name string, standard int, parts array<string>, "
    "shared_cells long, agreeing_cells long, miss double"
)


def find_subset_sums(
    series: DataFrame, max_sets: int | None = MAX_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return the matched totals with their `parts`, and the totals whose search is incomplete.

    `series` has one row per search group and `name`, with `is_whole` (true for totals), `stayed`
    (if true, missing cells count as zero) and `cells`, an array of `cell`, `value` and `scatter`
    structs. Groups are keyed by `release_id`, `restated` and `merges`; if `merges` is true, a sum
    needs at least two parts. Each name is used at most once per release.

    Single parts and pairs are always searched exhaustively. Finding larger sums is NP-hard, so a
    subset size is only searched if there are at most `max_sets` subsets up to that size. With None,
    every search runs to completion.
    """
    limit = max_sets or math.inf
    budget = FIRST_SETS
    results = []
    incomplete = []
    while True:
        blocked = materialize(_assign_blocks(series, min(budget, limit)))
        best_fits, deeper_candidates = run_concurrently(
            series.sparkSession,
            lambda: materialize(_resolve_conflicts(_find_fits(blocked))),
            lambda: materialize(_filter_deeper_search_candidates(blocked)),
        )
        results.append(best_fits.where("won").drop("won"))
        pending = (
            blocked.where("is_whole")
            .join(best_fits, _PLACE_KEYS, "left_semi")
            .select(deeper_candidates.columns)
        )
        if budget < limit:
            pending = pending.union(deeper_candidates)
        else:
            incomplete.append(deeper_candidates)

        sums = reduce(DataFrame.union, results)
        matched = sums.select("release_id", _explode_places().alias("name"))
        if (
            pending := materialize(pending.join(matched, _PLACE_KEYS, "left_anti"))
        ).isEmpty():
            unresolved = reduce(DataFrame.union, incomplete, deeper_candidates.limit(0))
            return sums, unresolved.join(matched, _PLACE_KEYS, "left_anti")
        unmatched = blocked.join(matched, _PLACE_KEYS, "left_anti").select(
            series.columns
        )
        totals = unmatched.join(pending, pending.columns, "left_semi")
        parts = unmatched.where("NOT is_whole").join(
            pending, _SEARCH_GROUP_KEYS, "left_semi"
        )
        series = materialize(totals.unionByName(parts))
        budget = budget * _BUDGET_GROWTH_FACTOR


def _explode_places() -> Column:
    return F.explode(F.array_append("parts", F.col("name")))


def _assign_blocks(series: DataFrame, budget: int) -> DataFrame:
    """Add each entity's `block`, its group's counts, and `depth`, the largest subset size to search.

    Added entities are sorted together so that all parts of a large split can be fitted in one tile.
    """
    is_part = ~F.col("is_whole")
    n_parts = F.col("n_parts")
    groups = series.groupBy(*_SEARCH_GROUP_KEYS).agg(
        F.count_if("is_whole").alias("n_wholes"),
        F.count_if(is_part).alias("n_parts"),
        F.count_if(is_part & F.col("stayed")).alias("n_stayed"),
    )
    depth = sum(
        (
            (n_parts <= max_parts).cast("int")
            for max_parts in _iter_max_part_counts(budget)
        ),
        F.lit(2),
    )
    groups = groups.where(
        (F.col("n_wholes") > 0) & (n_parts > F.col("merges").cast("int"))
    )
    numbered = with_row_number(
        series, ["stayed", "name"], [*_SEARCH_GROUP_KEYS, "is_whole"]
    )
    block = F.floor((F.col("position") - 1) / BLOCK_PLACES)
    blocked = numbered.join(groups, _SEARCH_GROUP_KEYS).withColumn("block", block)
    return blocked.withColumn("depth", F.least(depth, n_parts))


def _iter_max_part_counts(budget: int) -> Iterator[int]:
    """For each size from three up, yield the largest part count with at most `budget` subsets up to it."""
    for size in range(3, budget.bit_length()):
        subset_counts = (
            sum(math.comb(n, k) for k in range(1, size + 1)) for n in count(1)
        )
        yield next(
            max_parts
            for max_parts, n_subsets in enumerate(subset_counts)
            if n_subsets > budget
        )


def _find_fits(blocked: DataFrame) -> DataFrame:
    block_counts = (
        F.ceil(F.col(name) / BLOCK_PLACES).alias(name)
        for name in ("n_wholes", "n_parts")
    )
    groups = blocked.where("is_whole AND position = 1").select(
        *_SEARCH_GROUP_KEYS, "depth", *block_counts
    )
    schema = f"{groups.select(_SEARCH_GROUP_KEYS).schema.toDDL()}, whole_block long, part_blocks array<long>"
    tiles = groups.mapInPandas(_list_tiles, schema)
    block_ids = F.posexplode(
        F.array_prepend("part_blocks", F.col("whole_block"))
    ).alias("at", "block")
    tile_blocks = tiles.select("*", block_ids).withColumn("is_whole", F.col("at") == 0)

    # A tile's cost depends on its subset count, not its byte size, so partitions must not be coalesced.
    tile_keys = [*_SEARCH_GROUP_KEYS, "whole_block", "part_blocks"]
    n_partitions = int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = tile_blocks.join(
        blocked, [*_SEARCH_GROUP_KEYS, "is_whole", "block"]
    ).repartition(n_partitions, *tile_keys)
    array_cols = {name: F.col("cells")[name] for name in ("cell", "value", "scatter")}
    return (
        rows.withColumns(array_cols)
        .drop("cells")
        .groupBy(*tile_keys)
        .applyInPandas(_search_tile, _FITS_SCHEMA)
    )


def _list_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for *group_key, depth, n_total_blocks, n_part_blocks in batch.itertuples(
            index=False
        ):
            combos = (
                combinations(range(n_part_blocks), n) for n in range(1, depth + 1)
            )
            combos = [
                list(blocks)
                for same_size_combos in combos
                for blocks in same_size_combos
            ]
            for total_block in range(n_total_blocks):
                yield pd.DataFrame(
                    [(*group_key, total_block, blocks) for blocks in combos]
                )


def _search_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Return each total's two best fits under the strictest criteria met by any subset in the tile."""
    release_id, restated, merges, depth = tile[[*_SEARCH_GROUP_KEYS, "depth"]].iloc[0]
    col_idx, cells = pd.factorize(np.concatenate(tile["cell"]), sort=True)
    matrix = np.where(tile[["stayed"]], 0.0, np.full(len(cells), np.nan))
    matrix[np.repeat(tile.index, tile["cell"].map(len)), col_idx] = np.concatenate(
        tile["value"]
    )
    loose_tolerance = np.full(len(cells), _REVISED)
    loose_tolerance[col_idx] += np.concatenate(tile["scatter"])

    is_total = tile["is_whole"].to_numpy()
    names = tile["name"].to_numpy()
    parts = part_sums.TileParts(matrix[~is_total], tile["block"].to_numpy()[~is_total])

    def iter_fits(total: np.ndarray) -> Iterator[tuple]:
        for rank, sizes, criteria in _iter_match_criteria(
            restated, merges, depth, loose_tolerance
        ):
            if best_fits := parts.best_fits(total, sizes, criteria):
                for part_indices, *metrics in best_fits:
                    yield rank, sorted(names[~is_total][list(part_indices)]), *metrics
                return

    totals = zip(names[is_total], matrix[is_total], strict=True)
    rows = [
        (release_id, merges, name, *fit)
        for name, total in totals
        for fit in iter_fits(total)
    ]
    return pd.DataFrame(rows)


def _iter_match_criteria(
    restated: bool, merges: bool, depth: int, loose_tolerance: np.ndarray
) -> Iterator[tuple[int, range, MatchCriteria]]:
    """Yield (rank, subset sizes, criteria) tuples, strictest first."""
    criteria_by_rank = {0: (_EXACT, _EXACT)}
    if restated:
        loose_criteria = MatchCriteria(loose_tolerance), MatchCriteria(
            loose_tolerance, min_share=_LOOSE_SUM_SHARE
        )
        criteria_by_rank = {
            1: (_EXACT, _EXACT),
            2: (_BIASED, _BIASED),
            3: loose_criteria,
        }
    for rank, (single_criteria, sum_criteria) in criteria_by_rank.items():
        if not merges:
            yield 2 * rank, range(1, 2), single_criteria
        yield 2 * rank + 1, range(2, depth + 1), sum_criteria


def _resolve_conflicts(fits: DataFrame) -> DataFrame:
    """Select each total's best fit, flagging whether it is `ambiguous` and has `won` all its entities."""
    score_cols = "standard", "agreeing_cells"
    grouped = fits.groupBy(
        *_PLACE_KEYS, "merges", *score_cols, F.size("parts").alias("n")
    )
    closest_fit = F.min(F.struct("miss", "parts", "shared_cells"))
    candidates = grouped.agg(
        *(closest_fit[name].alias(name) for name in ("parts", "shared_cells")),
        (F.min("parts") != F.max("parts")).alias("ambiguous"),
    )
    best_fits = materialize(
        top_n_per_key(
            candidates, _PLACE_KEYS, ["standard", F.desc("agreeing_cells"), "n"]
        )
    )

    priority = F.struct("standard", "merges", -F.col("agreeing_cells"), "name")
    claims = best_fits.select(
        "release_id", _explode_places().alias("wanted"), priority.alias("bid")
    )
    winners = claims.groupBy("release_id", "wanted").agg(
        F.min("bid")["name"].alias("name")
    )
    tie_count = F.count("*").over(
        Window.partitionBy("release_id", "parts", *score_cols)
    )
    return best_fits.join(
        winners.groupBy(*_PLACE_KEYS).count(), _PLACE_KEYS, "left"
    ).select(
        *_PLACE_KEYS,
        "merges",
        "parts",
        "shared_cells",
        "agreeing_cells",
        (F.col("ambiguous") | (tie_count > 1)).alias("ambiguous"),
        F.col("count").eqNullSafe(F.col("n") + 1).alias("won"),
    )


def _filter_deeper_search_candidates(blocked: DataFrame) -> DataFrame:
    """Return the totals that could match a sum of more than `depth` parts, based on per-cell bounds."""
    value = F.col("value")
    depth = F.col("depth")
    n_stayed = F.col("n_stayed")
    depth_limited = blocked.where(depth < F.col("n_parts")).withColumn(
        "n_cells", F.size("cells")
    )
    cells = depth_limited.select("*", F.inline("cells")).drop("cells")
    bounds = (
        cells.where("NOT is_whole")
        .groupBy(*_SEARCH_GROUP_KEYS, "cell")
        .agg(
            F.sum(F.greatest(value, F.lit(0))).alias("all_gains"),
            F.sum(F.least(value, F.lit(0))).alias("all_losses"),
            F.min(value).alias("least"),
            F.count_if("stayed").alias("stayed_here"),
            F.count_if(~F.col("stayed")).alias("others_here"),
        )
    )
    total_cells = (
        cells.where("is_whole")
        .join(bounds, [*_SEARCH_GROUP_KEYS, "cell"], "left")
        .fillna(0)
    )

    max_parts = F.least("n_cells", "n_parts")
    margin = part_sums.error_margin(F.abs(value), _BIASED, max_parts)
    min_sum = (depth + 1 - n_stayed + F.col("stayed_here")) * F.col("least")
    min_sum = F.when(F.col("least") > 0, min_sum).otherwise(F.col("all_losses"))
    may_agree = (min_sum <= value + margin) & (F.col("all_gains") >= value - margin)
    is_in_all_parts = F.col("others_here") == F.col("n_parts") - n_stayed
    is_shared = may_agree | (
        is_in_all_parts & (F.abs(value) > part_sums.zero_threshold(max_parts))
    )
    counts = total_cells.groupBy(*_SEARCH_GROUP_KEYS, "name", depth).agg(
        F.count_if(may_agree).alias("agreeing"), F.count_if(is_shared).alias("shared")
    )
    min_agreeing = F.greatest(
        part_sums.min_agreeing_cells(depth + 1), _BIASED.min_share * F.col("shared")
    )
    return counts.where(F.col("agreeing") >= min_agreeing).select(
        *_SEARCH_GROUP_KEYS, "name"
    )
