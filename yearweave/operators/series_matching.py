"""Match renamed entities by comparing their time series.

Series are rows of `name`, `indicator`, `year` and `value`. A fingerprint hashes a value's log
magnitude and the deltas that follow it, all coarsely binned. Each cell has fingerprints of several
lengths. Long fingerprints rarely collide by chance. Short ones also match short or noisy series,
but collide for a fixed fraction of all pairs. Frequent fingerprints are never dropped, so a hot key
costs its probe count times its target count. Salting spreads that work across tasks.

Functions that take a `scope` only compare series with equal values in those columns.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearweave.functions.numbers import is_finite
from yearweave.operators.balance import lookup
from yearweave.operators.series_search import (
    COUNTS_SCHEMA,
    MISMATCH_PENALTY,
    compare_blocks,
)
from yearweave.workspace import materialize

# (Relative bin width for a value's magnitude, number of subsequent deltas). Narrow bins match
# copied values, wide bins tolerate a provider's constant bias, and long delta sequences stay
# unique across a large number of entities.
_FINGERPRINT_PARAMS = ((1e-4, 0), (0.02, 1), (0.05, 3), (0.5, 4), (0.5, 7), (0.05, 10))
_STEP_BIN_WIDTH = 0.04
_LONG_STEPS = 10

# Approximate number of target series per salted join key. Only affects load balancing.
_SERIES_PER_BLOCK = 64

# Approximate number of cells per side compared in one task. Does not affect results.
CELLS_PER_BLOCK = 750_000


class SharedFingerprints:
    """Fingerprints common to probes and targets, restricted to long ones if `only_long` is set."""

    def __init__(
        self,
        probes: DataFrame,
        targets: DataFrame,
        scope: Sequence[str] = (),
        only_long: bool = False,
    ):
        probe_fps, target_fps = (
            _compute_fingerprints(df, scope, only_long) for df in (probes, targets)
        )
        self._scope = list(scope)
        self._asked = materialize(probe_fps)
        self._owned = materialize(
            target_fps.join(self._asked, "fingerprint", "left_semi")
        )
        key_counts = self._owned.groupBy("fingerprint").count()
        self._crowds = materialize(key_counts.where(F.col("count") > _SERIES_PER_BLOCK))

    def pairs(self) -> DataFrame:
        """Return the distinct pairs of probe `name` and `target` that share a fingerprint."""
        probe_fps, target_fps = self._asked, self._owned
        n_blocks = F.ceil(F.coalesce("count", F.lit(1)) / _SERIES_PER_BLOCK)
        salted_targets = lookup(
            target_fps, self._crowds, ["fingerprint"], counts="count"
        ).select(
            "fingerprint",
            F.pmod(F.xxhash64("name"), n_blocks).alias("block"),
            F.col("name").alias("target"),
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_blocks - 1))
        salted_probes = lookup(probe_fps, self._crowds, ["fingerprint"]).withColumn(
            "block", all_salts
        )
        matches = salted_probes.join(salted_targets, ["fingerprint", "block"])
        return matches.select(*self._scope, "name", "target").distinct()


def filter_by_shared_fingerprint(
    pairs: DataFrame, probes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Keep the pairs of `name` and `target` that share at least one fingerprint."""

    def collect_fingerprints(series: DataFrame) -> DataFrame:
        return (
            _compute_fingerprints(series, ())
            .groupBy("name")
            .agg(F.collect_set("fingerprint"))
        )

    joined = pairs.join(collect_fingerprints(probes).toDF("name", "ours"), "name")
    joined = joined.join(
        collect_fingerprints(targets).toDF("target", "theirs"), "target"
    )
    return joined.where(F.arrays_overlap("ours", "theirs")).select(pairs.columns)


def count_cells(series: DataFrame) -> DataFrame:
    """Count the finite, non-zero cells of each `name` as `n_cells`."""
    return (
        _filter_informative_cells(series)
        .groupBy("name")
        .agg(F.count("*").alias("n_cells"))
    )


def group_identical_series(series: DataFrame) -> DataFrame:
    """Group entities with identical cells, returning each group's first `name` and size (`places`)."""
    checksum = F.bit_xor(F.xxhash64("indicator", "year", "value")).alias("checksum")
    groups = (
        _filter_informative_cells(series)
        .groupBy("name")
        .agg(checksum)
        .groupBy("checksum")
    )
    return groups.agg(F.min("name").alias("name"), F.count("*").alias("places")).drop(
        "checksum"
    )


def compute_agreement(
    pairs: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
    scope: Sequence[str] = (),
    tolerance: float = 0.02,
    max_bias: float = 0.0,
) -> DataFrame:
    """Count the `shared_cells` and `agreeing_cells` for each pair of `name` and `target`.

    Values agree if they are within the relative `tolerance`. They also agree if they differ by up
    to `max_bias` and had the same gap in the previous year, as when a provider uses a different
    methodology.
    """
    pair_keys = [*scope, "name", "target"]
    target_cells = _filter_informative_cells(targets).select(
        *scope,
        F.col("name").alias("target"),
        "indicator",
        "year",
        F.col("value").alias("theirs"),
    )
    gap = F.log(F.col("value") / F.col("theirs"))
    agrees = F.abs(gap) <= tolerance
    if max_bias:
        drift = gap - F.lag(gap).over(
            Window.partitionBy(*pair_keys, "indicator").orderBy("year")
        )
        agrees |= (F.abs(gap) <= max_bias) & (F.abs(drift) <= tolerance)
    return (
        pairs.select(*pair_keys)
        .join(_filter_informative_cells(probes), [*scope, "name"])
        .join(target_cells, [*scope, "target", "indicator", "year"])
        .withColumn("agrees", agrees)
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("shared_cells"),
            F.count_if("agrees").alias("agreeing_cells"),
        )
    )


def compute_agreement_upper_bound(
    candidates: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
    max_gap: float,
    tolerance: float = math.inf,
    min_odds: float = -math.inf,
) -> DataFrame:
    """Return each pair's exact `shared_cells` and an upper bound on its `agreeing_cells`.

    `candidates` holds pairs of `name` and `target`, or only names to compare with all targets.
    `max_gap` is the larger of the tolerance and bias used for `compute_agreement`. If `tolerance`
    is also given, the bound is exact up to rounding. Pairs whose `log_odds` cannot reach `min_odds`
    are omitted.

    Both sides are partitioned into blocks of complete series, and each pair of blocks is compared
    in one task. Only the series are shuffled, and omitted pairs are never materialized as rows.
    """

    def assign_tiles(series: DataFrame, side: str, other_side: str) -> DataFrame:
        block = (
            F.pmod(F.xxhash64("name"), F.lit(n_blocks[side])).cast("int").alias(side)
        )
        other_block = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[other_side] - 1))
        ).alias(other_side)
        return series.select(block, other_block, "name", "indicator", "year", "value")

    def compare_tile(probe_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return compare_blocks(
            probe_block, target_block, max_gap, min(tolerance, max_gap), min_odds
        )

    probes, targets = (
        _filter_informative_cells(df).where("year IS NOT NULL")
        for df in (probes, targets)
    )
    probes = materialize(probes.join(candidates, "name", "left_semi"))
    sides = {"ours": probes, "theirs": targets}
    n_blocks = {side: df.count() // CELLS_PER_BLOCK + 1 for side, df in sides.items()}
    left = assign_tiles(probes, "ours", "theirs")
    right = assign_tiles(targets, "theirs", "ours")
    tiles = left.groupBy(*sides).cogroup(right.groupBy(*sides))
    counts = tiles.applyInArrow(compare_tile, from_arrow_schema(COUNTS_SCHEMA))
    return (
        counts.join(candidates, ["name", "target"], "semi")
        if "target" in candidates.columns
        else counts
    )


def log_odds() -> Column:
    """Approximate the log odds that a pair is the same entity, based on its cell counts."""
    shared = F.col("shared_cells")
    agreeing = F.col("agreeing_cells")
    return agreeing - MISMATCH_PENALTY * (shared - agreeing)


def is_series_match(min_cells: int = 3, min_share: float = 0.6) -> Column:
    """Return whether enough of a pair's shared cells agree to treat it as the same series."""
    agreeing = F.col("agreeing_cells")
    return (agreeing >= min_cells) & (agreeing >= min_share * F.col("shared_cells"))


def _filter_informative_cells(series: DataFrame) -> DataFrame:
    """Keep finite, non-zero cells. Zeros are too common to identify an entity."""
    return series.where(is_finite("value") & (F.col("value") != 0))


def _compute_fingerprints(
    series: DataFrame, scope: Sequence[str], only_long: bool = False
) -> DataFrame:
    specs = [
        spec for spec in _FINGERPRINT_PARAMS if spec[1] >= _LONG_STEPS or not only_long
    ]
    window = Window.partitionBy(*scope, "name", "indicator").orderBy("year")
    max_length = max(length for _, length in _FINGERPRINT_PARAMS)
    lead_cols = {
        f"size_{n}": F.lead("size", n).over(window) for n in range(1, max_length + 1)
    }
    log_values = map(F.col, ["size", *lead_cols])
    delta_bins = [
        F.floor((curr - prev) / _STEP_BIN_WIDTH) for prev, curr in pairwise(log_values)
    ]

    def build_fingerprint(width: float, length: int) -> Column:
        bins = [F.floor(F.col("size") / width), *delta_bins[:length]]
        return F.when(
            bins[-1].isNotNull(), F.xxhash64(*scope, "indicator", "year", *bins)
        )

    fingerprints = F.array(
        *(build_fingerprint(width, length) for width, length in specs)
    )
    return (
        _filter_informative_cells(series)
        .withColumn("size", F.log(F.abs("value")))
        .withColumns(lead_cols)
        .select(*scope, "name", F.explode(fingerprints).alias("fingerprint"))
        .where(F.col("fingerprint").isNotNull())
    )
