"""Distribute exact block quotas across shards, as a uniform shuffle of all blocks would.

Each tree node holds a range of shards and a block range for each source present in it. The left
child receives enough blocks to fill its shards, with per-source counts sampled from a multivariate
hypergeometric distribution. The tree operates only on counts, so no blocks are moved or sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.llm.corpus import constant, index_array, let

# Number of tree levels to expand before repartitioning the nodes across all tasks.
_LEVELS_PER_STAGE = 4

_SHARES_SCHEMA = "array<struct<source: int, first_block: long, n_blocks: long>>"


def split_quotas(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int = 0
) -> DataFrame:
    """Return rows of `shard`, `source` (an index into `quotas`), `first_block` and `n_blocks`.

    Each source's ranges are disjoint and cover its quota. Shard sizes differ by at most one block.
    """
    base_size, remainder = divmod(sum(quotas), n_shards)
    low, high = F.col("low"), F.col("high")
    middle = F.shiftright(low + high + 1, 1)
    n_larger_shards = F.least(middle, F.lit(remainder)) - F.least(low, F.lit(remainder))
    left_capacity = (middle - low).cast("long") * base_size + n_larger_shards
    node_seed = F.xxhash64(low, high, F.lit(seed))
    sampled_counts = multivariate_hypergeometric(
        F.col("counts"), left_capacity, node_seed
    )

    def left_share(share: Column, n_left: Column) -> Column:
        return share.withField("n_blocks", n_left)

    def right_share(share: Column, n_left: Column) -> Column:
        shifted = share.withField("first_block", share["first_block"] + n_left)
        return shifted.withField("n_blocks", share["n_blocks"] - n_left)

    def make_node(low: Column, high: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share["n_blocks"] > 0)
        return F.struct(low.alias("low"), high.alias("high"), non_empty.alias("shares"))

    def make_children(left_counts: Column) -> Column:
        left, right = (
            F.zip_with("shares", left_counts, fn) for fn in (left_share, right_share)
        )
        children = F.array(make_node(low, middle, left), make_node(middle, high, right))
        return F.filter(children, lambda child: F.size(child["shares"]) > 0)

    shares = [
        dict(source=source, first_block=0, n_blocks=n)
        for source, n in enumerate(quotas)
    ]
    root = make_node(F.lit(0), F.lit(n_shards), constant(shares, _SHARES_SCHEMA))
    nodes = spark.range(1, numPartitions=1).select(F.inline(F.array(root)))
    child_rows = F.inline(let(sampled_counts, make_children))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(spark.sparkContext.defaultParallelism)
        nodes = nodes.withColumn("counts", F.col("shares.n_blocks")).select(child_rows)
    return nodes.select(low.alias("shard"), F.inline("shares"))


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample the count of each category among `draws` items drawn without replacement.

    The draws are split recursively between the two halves of the categories.
    """

    def sample(counts: Column) -> Column:
        def split_level(group_draws: Column, level: Column) -> Column:
            width = F.call_function("shiftleft", F.lit(1), level)

            def sum_group(group_index: Column) -> Column:
                group_counts = F.slice(counts, group_index * width + 1, width)
                return F.aggregate(
                    group_counts, F.lit(0).cast("long"), lambda acc, n: acc + n
                )

            def split_draws(n: Column, index: Column) -> Column:
                split_seed = F.xxhash64(seed, level, index)
                halves = F.array(sum_group(2 * index), sum_group(2 * index + 1))
                n_left = let(
                    halves, lambda sums: hypergeometric(sums[0], sums[1], n, split_seed)
                )
                return let(n_left, lambda n_left: F.array(n_left, n - n_left))

            return F.flatten(F.transform(group_draws, split_draws))

        levels = F.reverse(
            index_array(F.length(F.bin(F.greatest(F.size(counts) - 1, F.lit(0)))))
        )
        return F.slice(
            F.aggregate(levels, F.array(draws), split_level), 1, F.size(counts)
        )

    return let(counts, sample)


def hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items among `draws` items drawn without replacement.

    Uses the Gumbel-max trick in a single pass over the outcomes, updating the log-probability by
    the ratio of consecutive probabilities. Outcomes more than ten standard deviations from the mean
    are skipped, since no 53-bit random number could select them.
    """
    mean = draws.cast("double") * n_good / F.greatest(n_good + n_bad, F.lit(1))
    max_deviation = 10 * F.sqrt(mean) + 30
    min_outcome = F.greatest(F.lit(0), draws - n_bad, F.floor(mean - max_deviation))
    max_outcome = F.least(draws, n_good, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2**52
        numer = (n_good - outcome).cast("double") * (draws - outcome)
        denom = (outcome + 1).cast("double") * (n_bad - draws + outcome + 1)
        log_weight = acc["log_weight"]
        state = make_state(
            log_weight + F.log(numer / denom),
            log_weight - F.log(-F.log(uniform)),
            outcome,
        )
        return state.withField("best", F.greatest(acc["best"], state["best"]))

    initial = make_state(F.lit(0.0), F.lit(float("-inf")), min_outcome)
    sample = F.aggregate(F.sequence(min_outcome, max_outcome), initial, update_state)[
        "best"
    ]["outcome"]
    return F.when(draws > 0, sample).otherwise(0)
