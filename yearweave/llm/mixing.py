"""Mix sources to target weights and shuffle them into shards, using only DataFrame operations.

Each source's documents are put in a seeded random order and sampled in that order, over multiple
epochs if needed, until the source reaches its target. Consecutive draws are grouped into blocks. A
splitting tree distributes each source's exact block count across the shards, and the documents are
then shuffled within each shard.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.llm.corpus import (
    Corpus,
    constant,
    index_array,
    join_by_doc,
    repartition_if_small,
    stored,
    text_or_empty,
    split_on_whitespace,
)
from yearweave.llm.splitting_tree import split_quotas

# Target number of documents per slice, and maximum number of slices per source.
SLICE_DOCS, _MAX_SLICES = 64, 2**16

_PLANS_SCHEMA = "array<struct<n_docs: long, size: long, target: double, epochs: int, remainder: long>>"
_PERMUTATIONS_SCHEMA = "array<struct<quota: long, stride: long, shift: long>>"


class MixResult(NamedTuple):
    """The result of `mix_sources`."""

    documents: DataFrame
    """One row per draw with its 0-based `epoch`, ordered by `shard` and `position` within the shard."""
    account: DataFrame
    """Report per input row: `size`, `source_size`, the source's `target`, words `taken` and `draws`."""


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    shard_words: int = 2**22,
    min_shards: int = 1,
    block_docs: int = 8,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents so that each `source` contributes words in proportion to its weight.

    The mix targets `total_words` words, which defaults to the corpus size. No document is sampled
    more than `max_epochs` times; a source's shortfall is redistributed to the others by weight. Each
    source ends up within half a document of its target. The output has at least `min_shards` shards,
    and more if needed to keep each at about `shard_words` words. The result depends on the rows and
    the seed, not on the input partitioning.

    A null source uses the weight under the key None, and a source without a weight is not sampled. A
    null or empty text has size 0 and is sampled like any other, unless its source's target is 0.
    Very long texts are never truncated. Duplicate rows are sampled independently.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    spark, corpus = docs.sparkSession, Corpus(docs)
    sizes = stored(_document_sizes(corpus, list(weights)))

    # Collects at most one row per weight, plus one for all sources without a weight.
    totals = sizes.groupBy("source").agg(F.count("*"), F.sum("size")).collect()
    totals = {source: (n_docs, size) for source, n_docs, size in totals}
    n_docs, source_sizes = zip(
        *(totals.get(i, (0, 0)) for i in range(len(weights) + 1))
    )
    word_budget = sum(source_sizes) if total_words is None else total_words
    targets = capped_shares(
        word_budget, [*weights.values(), 0], [max_epochs * n for n in source_sizes]
    )
    plan = constant(
        list(map(_plan_source, n_docs, source_sizes, targets)), _PLANS_SCHEMA
    )[F.col("source")]

    draws = stored(_explode_draws(_rank_randomly(sizes, plan, seed), plan, block_docs))
    block_counts = dict(draws.groupBy("source").agg(F.max("block") + 1).collect())
    quotas = [block_counts.get(source, 0) for source in range(len(targets))]
    n_shards = max(min_shards, math.ceil(sum(targets) / shard_words))
    blocks = permuted_blocks(split_quotas(spark, quotas, n_shards, seed), quotas, seed)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("doc", "epoch", F.lit(seed)), "doc"
    )
    position = (F.row_number().over(shard_window).cast("long") - 1).alias("position")
    placements = draws.join(blocks.hint("shuffle_hash"), ["source", "block"])
    placements = stored(placements.select("doc", "size", "epoch", "shard", position))

    placement_cols = {name: name for name in ("epoch", "shard", "position")}
    documents = corpus.restore(join_by_doc(corpus.rows, placements), **placement_cols)
    draws_by_doc = placements.groupBy("doc").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list(F.struct(*placement_cols))).alias("draws"),
    )
    report = corpus.restore(
        corpus.rows.join(sizes, "doc").join(draws_by_doc, "doc", "left"),
        size="size",
        source_size=F.when(F.col("source") < len(weights), plan["size"]),
        target=plan["target"],
        taken=F.coalesce("taken", F.lit(0)),
        draws=F.coalesce("draws", F.array()),
    )
    return MixResult(documents.orderBy("shard", "position"), report)


def capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: caps[index] / nonzero_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), remaining * nonzero_weights[index] / remaining_weight
        )
        remaining -= shares[index]
        remaining_weight -= nonzero_weights[index]
    return shares


def round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), max_sources: int = 100_000
) -> dict[str | None, float]:
    """Assign the weights in `cycle` to the sources round-robin, in code point order with null last.

    Raises ValueError for more than `max_sources` sources, since the weights must fit in driver memory.
    """
    sources = docs.select(F.col("source").cast("string")).distinct()
    names = sources.orderBy(F.asc_nulls_last("source")).take(max_sources + 1)
    if len(names) > max_sources:
        raise ValueError(f"there are more than {max_sources} sources")
    return {name: cycle[index % len(cycle)] for index, (name,) in enumerate(names)}


def permuted_blocks(allocations: DataFrame, quotas: list[int], seed: int) -> DataFrame:
    """Expand each shard's block range into `block` numbers, applying a random permutation per source."""
    rng = Random(seed)
    permutation = constant(
        [_random_affine_permutation(n, rng) for n in quotas], _PERMUTATIONS_SCHEMA
    )[F.col("source")]
    # Use a decimal because the product of two block numbers can overflow a long.
    block_index = (F.col("first_block") + F.col("nth")).cast("decimal(19,0)")
    block = (block_index * permutation["stride"] + permutation["shift"]) % permutation[
        "quota"
    ]
    exploded = allocations.withColumn("nth", F.explode(index_array(F.col("n_blocks"))))
    return exploded.select("shard", "source", block.cast("long").alias("block"))


def _document_sizes(corpus: Corpus, source_names: list[str | None]) -> DataFrame:
    """Return each document's word count and source index. Unlisted sources get `len(source_names)`."""
    source_lookup = corpus.rows.sparkSession.range(1, numPartitions=1)
    source_lookup = source_lookup.select(
        F.posexplode(constant(source_names, "array<string>")).alias("source", "name")
    )
    join_condition = F.col("rest.source").cast("string").eqNullSafe(F.col("name"))
    joined = repartition_if_small(corpus.rows).join(
        F.broadcast(source_lookup), join_condition, "left"
    )
    return joined.select(
        "doc",
        F.coalesce("source", F.lit(len(source_names))).alias("source"),
        F.size(split_on_whitespace(text_or_empty())).cast("long").alias("size"),
    )


def _plan_source(n_docs: int, size: int, target: Fraction) -> dict:
    epochs, remainder = divmod(round(target), size or 1)
    return dict(
        n_docs=n_docs,
        size=size,
        target=float(target),
        epochs=epochs,
        remainder=remainder,
    )


def _rank_randomly(sizes: DataFrame, plan: Column, seed: int) -> DataFrame:
    """Add each document's random `rank` within its source and the cumulative word count `before` it.

    Documents are ordered by a random slice first, so even a very large source's prefix sums are
    computed in parallel.
    """
    n_slices = F.least(F.ceil(plan["n_docs"] / SLICE_DOCS), F.lit(_MAX_SLICES))
    doc_hash = F.xxhash64("doc", F.lit(seed))
    sliced = sizes.withColumns({"lot": doc_hash, "slice": F.pmod(doc_hash, n_slices)})

    def sum_preceding(value: str | Column, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    source_window = Window.partitionBy("source").orderBy("slice")
    offsets = sliced.groupBy("source", "slice").agg(
        sum_preceding(F.count("*"), source_window).alias("slice_rank"),
        sum_preceding(F.sum("size"), source_window).alias("slice_before"),
    )
    slice_window = Window.partitionBy("source", "slice").orderBy("lot", "doc")
    return sliced.join(offsets, ["source", "slice"]).withColumns(
        {
            "rank": F.col("slice_rank") + F.row_number().over(slice_window) - 1,
            "before": F.col("slice_before") + sum_preceding("size", slice_window),
        }
    )


def _explode_draws(ranked: DataFrame, plan: Column, block_docs: int) -> DataFrame:
    """Return one row per draw. The last epoch includes documents whose midpoint is within the target."""
    in_last_epoch = 2 * F.col("before") + F.col("size") < 2 * plan["remainder"]
    epochs = index_array(plan["epochs"] + in_last_epoch.cast("int"))
    draw_index = F.col("epoch") * plan["n_docs"] + F.col("rank")
    block = F.call_function("div", draw_index, F.lit(block_docs)).alias("block")
    draws = ranked.withColumn("epoch", F.explode(epochs))
    return draws.select("doc", "epoch", "size", "source", block)


def _random_affine_permutation(quota: int, rng: Random) -> dict:
    """Return the parameters of a random affine permutation of `range(quota)`."""
    stride = rng.randint(1, quota + 1)
    shift = rng.randint(0, quota)
    while math.gcd(stride, quota) > 1:
        stride += 1
    return dict(quota=quota, stride=stride, shift=shift)
