"""Classify the entities removed in a release and identify their successors.

Releases restate history, so a removed entity's values reappear in its successors: under a new name,
as the sum of several entities, or as part of a larger one. Simple renames, which can be very
numerous, are found by joining on fingerprints. The remaining entities are compared with sums of the
added entities and of the changes in existing ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_finite
from yearweave.operators import series_matching
from yearweave.operators.release_diff import (
    build_changelog,
    pair_consecutive_releases,
    compare_consecutive_cells,
)
from yearweave.operators.sum_search import (
    CARRIED_OVER,
    MAX_SCATTER,
    MAX_SETS,
    find_subset_sums,
)
from yearweave.workspace import materialize, run_concurrently

_PLACE_KEYS = ["release_id", "name"]
_EVIDENCE_COLUMNS = ["shared_cells", "agreeing_cells", "ambiguous"]
_LINK_COLUMNS = [*_PLACE_KEYS, "fate", "successor", *_EVIDENCE_COLUMNS]


def classify_removed_entities(
    archive: DataFrame, max_sets: int | None = MAX_SETS
) -> DataFrame:
    """Return one row per removed `country` and `successor`, with its `fate` and supporting counts.

    The fate is `renamed`, `split`, `merged`, or `dropped`, which has no successor. A link is
    `ambiguous` if other entities match equally well, such as when two have identical values.

    An entity is `dropped` only if every sum was evaluated or ruled out. It is `unresolved` if no
    evaluated sum matches and searching the larger sums that might would exceed `max_sets`. The
    default covers all sums of three among 391 entities, of four among 124 and of any size among 23.
    Pass None to disable the limit.
    """
    changes = _find_changed_entities(archive)
    removed = changes.filter(F.col("status") == "vanished")
    cells = _build_comparison_cells(archive, changes)
    renames, revisions = run_concurrently(
        archive.sparkSession,
        lambda: materialize(_find_simple_renames(cells)),
        lambda: materialize(_estimate_revision_factors(cells)),
    )

    matched = renames.select(
        "release_id", F.explode(F.array("name", "successor")).alias("name")
    )
    pending_releases = removed.join(renames, _PLACE_KEYS, "left_anti").select(
        "release_id"
    )
    changed_cells = cells.filter(
        F.col("status").isNotNull() | (F.col("before") != F.col("after"))
    )
    unmatched = changed_cells.join(pending_releases, "release_id", "left_semi").join(
        matched, _PLACE_KEYS, "left_anti"
    )
    series = materialize(
        _build_delta_series(
            unmatched.join(revisions, ["release_id", "indicator"], "left")
        )
    )
    sums, incomplete = find_subset_sums(series, max_sets)

    # An incomplete merge search for an added entity leaves its release's unmatched entities unresolved.
    split_flags = (
        incomplete.filter("NOT merges")
        .groupBy(*_PLACE_KEYS)
        .agg(F.lit(True).alias("own"))
    )
    merge_flags = incomplete.groupBy("release_id").agg(
        F.bool_or("merges").alias("merges")
    )
    default_fate = F.when(F.col("own") | F.col("merges"), "unresolved").otherwise(
        "dropped"
    )
    links = removed.join(
        renames.union(_build_successor_links(sums, changes)), _PLACE_KEYS, "left"
    )
    return (
        links.join(split_flags, _PLACE_KEYS, "left")
        .join(merge_flags, "release_id", "left")
        .select(
            "release_id",
            "previous_id",
            "dataset",
            F.col("name").alias("country"),
            F.coalesce("fate", default_fate).alias("fate"),
            "successor",
            *_EVIDENCE_COLUMNS,
        )
    )


def _find_changed_entities(archive: DataFrame) -> DataFrame:
    change = F.col("change")
    status = F.when(change == "country_removed", "vanished").otherwise("appeared")
    entities = build_changelog(archive, pair_consecutive_releases(archive)).filter(
        change.startswith("country")
    )
    return materialize(entities.withColumn("status", status).drop("change"))


def _build_comparison_cells(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all `before` and `after` values for releases that removed an entity.

    Entities present in both releases have a null `status`.
    """
    pairs = (
        changes.filter("status = 'vanished'")
        .select("release_id", "previous_id")
        .distinct()
    )
    cells = compare_consecutive_cells(archive, pairs).toDF(
        *_PLACE_KEYS, "year", "indicator", "before", "after"
    )
    finite_cells = cells.filter(
        is_finite(F.zeroifnull("before") + F.zeroifnull("after"))
    )
    return materialize(
        finite_cells.join(changes.select(*_PLACE_KEYS, "status"), _PLACE_KEYS, "left")
    )


def _estimate_revision_factors(cells: DataFrame) -> DataFrame:
    """Estimate the median revision `factor` and its `scatter` per release and indicator."""
    quartiles = F.percentile_approx(F.try_divide("after", "before"), [0.25, 0.5, 0.75])
    scatter = F.least(2 * (quartiles[2] - quartiles[0]), F.lit(MAX_SCATTER))
    grouped = cells.filter("before != 0 AND after IS NOT NULL").groupBy(
        "release_id", "indicator"
    )
    return grouped.agg(quartiles[1].alias("factor"), scatter.alias("scatter"))


def _find_simple_renames(cells: DataFrame) -> DataFrame:
    """Match removed entities one-to-one with added ones. Identical series are paired in name order."""
    removed = cells.filter("status = 'vanished'").withColumnRenamed("before", "value")
    added = cells.filter("status = 'appeared'").withColumnRenamed("after", "value")
    pairs = series_matching.SharedFingerprints(removed, added, ["release_id"]).pairs()
    scored = series_matching.compute_agreement(
        pairs, removed, added, ["release_id"], CARRIED_OVER
    )

    agreeing = F.col("agreeing_cells")
    name_cols = ("name", "target")
    windows = [Window.partitionBy("release_id", name_col) for name_col in name_cols]
    ranks = [
        F.row_number().over(w.orderBy(agreeing.desc(), *name_cols)) for w in windows
    ]
    tie_counts = [
        F.count("*").over(w.orderBy(agreeing).rangeBetween(0, 0)) for w in windows
    ]
    return (
        scored.filter(series_matching.is_series_match())
        .withColumns(
            {"paired": ranks[0] == ranks[1], "ambiguous": F.greatest(*tie_counts) > 1}
        )
        .filter("paired")
        .withColumn(
            "rivals", F.greatest(*(F.count("*").over(w) for w in reversed(windows)))
        )
        .filter("rivals = 1")
        .select(*_PLACE_KEYS, F.lit("renamed"), "target", *_EVIDENCE_COLUMNS)
        .toDF(*_LINK_COLUMNS)
    )


def _build_delta_series(cells: DataFrame) -> DataFrame:
    """Build each entity's series of deltas: as published and `restated`, as a total and as a part."""
    flag_values = F.explode(F.lit([False, True]))
    factor = F.coalesce(F.when(F.col("restated"), F.col("factor")), F.lit(1.0))
    before = F.col("before") * factor
    after = F.col("after")
    cell = F.struct(
        F.xxhash64("indicator", "year").alias("cell"),
        F.coalesce(after - before, before, after).alias("value"),
        F.zeroifnull("scatter").alias("scatter"),
    )
    grouped = cells.withColumn("restated", flag_values).groupBy(
        *_PLACE_KEYS, "status", "restated"
    )
    role_cols = {
        "stayed": F.col("status").isNull(),
        "is_whole": F.col("status").eqNullSafe("vanished") != F.col("merges"),
    }
    series = grouped.agg(F.collect_list(cell).alias("cells")).withColumn(
        "merges", flag_values
    )
    return series.withColumns(role_cols).drop("status")


def _build_successor_links(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Explode the matched sums into one row per removed `name` and `successor`."""
    merges = F.col("merges")
    total = F.col("name")
    part = F.col("part")
    statuses = changes.select("release_id", total.alias("part"), "status")
    pairs = sums.withColumn("part", F.explode("parts"))
    pairs = pairs.join(statuses, ["release_id", "part"], "left")
    fate = (
        F.when(~merges & (F.size("parts") > 1), "split")
        .when(F.col("status") == "appeared", "renamed")
        .otherwise("merged")
    )
    old_name = F.when(merges, part).otherwise(total)
    new_name = F.when(merges, total).otherwise(part)
    return pairs.select(
        "release_id", old_name, fate, new_name, *_EVIDENCE_COLUMNS
    ).toDF(*_LINK_COLUMNS)
