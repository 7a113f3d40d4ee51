"""Record linkage: match names missing from the entity register to registered countries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.text import normalize_name
from yearweave.operators import series_matching
from yearweave.operators.balance import spread, top_n_per_key
from yearweave.operators.layout import get_measure_columns, to_long
from yearweave.operators.names import unknown_rows
from yearweave.operators.observations import carbon_to_co2, merge_sources, filter_valid
from yearweave.operators.spelling import (
    MAX_EDIT_DISTANCE,
    find_fuzzy_matches,
    find_substring_matches,
)
from yearweave.workspace import materialize, run_concurrently

# Maximum deviation of a provider's value from the published one for the two to agree, and maximum
# bias of a whole series whose deviation is consistent from year to year.
_TOLERANCE, _MAX_BIAS = 0.025, 0.25

# About 90% of cells agree for a true match, versus about a third for another entity of similar
# size. So an agreeing cell adds about 1 to the log odds of a match and any other subtracts 2.
# Without evidence from the name, the odds must be high enough to rule out a chance match.
_MIN_LOG_ODDS = 12

# Minimum number of shared cells needed to reject a spelling match.
_MIN_CONTRADICTING_CELLS = 3

_MATCH_BASES = ("both", "values", "spelling")
_PAIR_KEYS = ["name", "target"]


def match_entities(
    observations: DataFrame, aliases: DataFrame, entities: DataFrame, panel: DataFrame
) -> DataFrame:
    """Return each unknown `entity` with its matching `country`, if any.

    `basis` is `both` if the name resembles or contains the country's and the values match the
    published ones, `values` if the values alone are conclusive, or `spelling` if there are too few
    values to compare. A similar name with different values is a different entity and is not linked.
    A name whose values match several countries equally well is also unlinked, as `ambiguous`.

    The first pass scores fuzzy and substring name matches, plus candidates that share a long
    fingerprint. A name is resolved if one of these gives a link that agrees on most of its cells.
    Unresolved names with enough cells for a `values` link go to a second pass, which prunes
    candidates with an exact upper bound and scores the rest if they share a short fingerprint.
    """
    measures = get_measure_columns(panel)

    def to_series(df: DataFrame) -> DataFrame:
        return to_long(df, measures).withColumnRenamed("country", "name")

    unmatched_df = materialize(unknown_rows(observations, aliases, entities))
    valid_df = carbon_to_co2(filter_valid(unmatched_df, measures))
    unmatched_panel = merge_sources(
        valid_df.withColumnRenamed("entity", "country"), measures
    )
    published_series = to_series(panel.join(entities, "country", "left_semi"))
    names = unmatched_df.select("entity").distinct()

    def build_value_index() -> (
        tuple[DataFrame, DataFrame, series_matching.SharedFingerprints]
    ):
        probes = materialize(to_series(unmatched_panel))
        distinct_series = materialize(
            series_matching.group_identical_series(published_series)
        )
        targets = get_target_series(distinct_series.withColumnRenamed("name", "target"))
        return (
            probes,
            distinct_series,
            series_matching.SharedFingerprints(probes, targets, only_long=True),
        )

    def get_target_series(pairs: DataFrame) -> DataFrame:
        return to_series(
            panel.join(pairs.select("target").toDF("country"), "country", "left_semi")
        )

    (probes, distinct_series, fingerprints), name_candidates = run_concurrently(
        panel.sparkSession,
        build_value_index,
        lambda: materialize(_find_name_candidates(names, entities)),
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        pairs = materialize(candidates.select(*_PAIR_KEYS).distinct())
        cell_counts = series_matching.compute_agreement(
            spread(pairs),
            probes,
            get_target_series(pairs),
            tolerance=_TOLERANCE,
            max_bias=_MAX_BIAS,
        )
        target_groups = distinct_series.withColumnRenamed("name", "target")
        return (
            pairs.join(cell_counts, _PAIR_KEYS, "left")
            .join(target_groups, "target", "left")
            .fillna(0)
        )

    probe_sizes = series_matching.count_cells(probes)
    first_pass = materialize(
        score_candidates(fingerprints.pairs().union(name_candidates))
    )
    is_majority_match = _match_basis().isNotNull() & (
        2 * F.col("agreeing_cells") > F.col("n_cells")
    )
    # No second-pass pair can have the strongest basis, so a `both` match also resolves a name.
    resolved = first_pass.join(probe_sizes, "name").filter(
        is_majority_match | (_match_basis() == "both")
    )
    unresolved = probe_sizes.filter(F.col("n_cells") >= _MIN_LOG_ODDS).join(
        resolved, "name", "left_anti"
    )
    all_targets = get_target_series(distinct_series.withColumnRenamed("name", "target"))
    feasible_pairs = series_matching.compute_agreement_upper_bound(
        unresolved, probes, all_targets, _MAX_BIAS, _TOLERANCE, _MIN_LOG_ODDS
    )
    new_pairs = materialize(feasible_pairs.join(first_pass, _PAIR_KEYS, "left_anti"))
    remaining_probes = probes.join(new_pairs, "name", "left_semi")
    second_pass = score_candidates(
        series_matching.filter_by_shared_fingerprint(
            new_pairs, remaining_probes, get_target_series(new_pairs)
        )
    )
    return names.join(
        _select_best_links(first_pass.union(second_pass)), "entity", "left"
    )


def _find_name_candidates(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Pair each `entity` with every registered `country` whose name it resembles or contains."""
    source_names = names.select("entity", normalize_name(F.col("entity")).alias("text"))
    target_names = entities.select(
        "country", normalize_name(F.col("country")).alias("match")
    )
    distinct_names = (
        source_names.select("text").distinct(),
        target_names.select("match").distinct(),
    )
    matches = (
        find_fuzzy_matches(*distinct_names)
        .drop("distance")
        .union(find_substring_matches(*distinct_names))
    )
    return (
        matches.join(source_names, "text")
        .join(target_names, "match")
        .select("entity", "country")
    )


def _edit_distance() -> Column:
    return F.levenshtein(normalize_name(F.col("name")), normalize_name(F.col("target")))


def _contains_target_name() -> Column:
    return normalize_name(F.col("name")).contains(normalize_name(F.col("target")))


def _is_significant() -> Column:
    return series_matching.log_odds() >= _MIN_LOG_ODDS


def _match_basis() -> Column:
    """Return the first of `_MATCH_BASES` that a scored pair satisfies, or null."""
    is_fuzzy_match = _edit_distance() <= MAX_EDIT_DISTANCE
    conditions = (
        (is_fuzzy_match | _contains_target_name())
        & series_matching.is_series_match(min_cells=1),
        _is_significant(),
        is_fuzzy_match & (F.col("shared_cells") < _MIN_CONTRADICTING_CELLS),
    )
    return F.coalesce(*map(F.when, conditions, _MATCH_BASES))


def _select_best_links(scored_pairs: DataFrame) -> DataFrame:
    shared_cells = F.col("shared_cells")
    agreeing_cells = F.col("agreeing_cells")
    basis_rank = F.array_position(F.lit(list(_MATCH_BASES)), F.col("basis"))
    links = scored_pairs.withColumns(
        {"basis": _match_basis(), "edits": _edit_distance()}
    ).dropna(subset="basis")
    links = links.withColumnsRenamed({"name": "entity", "target": "country"})

    tie_window = Window.partitionBy("entity", "basis", agreeing_cells)
    is_tied = (F.col("basis") == "values") & (F.sum("places").over(tie_window) > 1)
    sort_keys = basis_rank, agreeing_cells.desc(), "edits", "country"
    best_links = top_n_per_key(
        links.withColumn("is_tied", is_tied), ["entity"], sort_keys
    )
    tie_overrides = {"country": None, "basis": "ambiguous", "edits": None}
    link_columns = [
        F.when(F.col("is_tied"), v).otherwise(F.col(n)).alias(n)
        for n, v in tie_overrides.items()
    ]
    return best_links.select("entity", *link_columns, shared_cells, agreeing_cells)
