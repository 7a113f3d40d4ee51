"""Split large candidate groups by prefix filtering, without separating any similar pair.

Shingles are globally ordered, rarest first. The overlap of two documents is bounded by the weight
of either one from their first common shingle onward. Similarity t requires an overlap of t times
the weight of each document, and 2t / (1 + t) times the weight of the lighter one. That shingle must
therefore be in the long prefix of both and the short prefix of one (Xiao et al., WWW 2008). Pages
with enough unique content have no template shingles in their short prefixes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.corpus import index_array, stored
from yearweave.operators.balance import lookup


def prefix_lengths(
    weights: np.ndarray, total: float, threshold: float
) -> dict[str, int]:
    """Compute `n_short` and `n_long` from a document's shared shingle weights, rarest first."""
    suffix_weights = np.cumsum(weights[::-1], dtype=float)
    ratios = {"n_short": 2 * threshold / (1 + threshold), "n_long": threshold}
    return {
        name: int(np.sum(suffix_weights >= ratio * total))
        for name, ratio in ratios.items()
    }


def has_prefix_overlap(
    shingles: np.ndarray, starts: np.ndarray, n_short: np.ndarray, n_long: np.ndarray
) -> np.ndarray:
    """Return a mask of the documents that may be similar to another document.

    `starts` holds the offset of each document's shingle codes in `shingles`.
    """
    short, long = (
        shingles[blocks.concat_ranges(starts, length)] for length in (n_short, n_long)
    )
    short_freq, long_freq = (
        np.bincount(codes, minlength=len(shingles)) for codes in (short, long)
    )
    cumulative_matches = blocks.counts_to_offsets(
        (short_freq[long] > 0) & (long_freq[long] > 1)
    )
    return np.diff(cumulative_matches[blocks.counts_to_offsets(n_long)]) > 0


def prefix_neighbourhoods(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Group rows of `doc`, `load` and class `label` under hub documents by their prefix shingles.

    Any two similar documents from different classes share a `hub` in which at least one is flagged
    `outside`. The flag marks either the members whose class differs from the hub's or the members
    matched on a short prefix, whichever set has the lower total load.
    """
    prefix = F.transform(
        index_array(F.col("n_long")), lambda i: F.substring("hashes", 8 * i + 1, 8)
    )
    prefixes = sketches.select("doc", "n_short", prefix.alias("prefix"))
    docs = stored(
        candidates.select("doc", "load", "label").distinct().join(prefixes, "doc")
    )
    entries = docs.select("*", F.posexplode("prefix").alias("place", "shingle")).drop(
        "prefix"
    )
    entries = entries.withColumn("short", F.col("place") < F.col("n_short"))

    min_member = F.min(F.struct("label", "doc"))
    buckets = entries.groupBy("shingle").agg(
        min_member["doc"].alias("hub"),
        min_member["label"].alias("root"),
        F.count("*").alias("n"),
        (F.bool_or("short") & (min_member["label"] != F.max("label"))).alias(
            "may_link"
        ),
    )
    members = lookup(
        entries, stored(buckets.filter("may_link")), ["shingle"], "inner", counts="n"
    )
    is_other_class = (F.col("label") != F.col("root")).alias("foreign")
    members = members.groupBy("hub", "doc", "load", "label", is_other_class)
    members = stored(members.agg(F.bool_or("short").alias("short")))

    is_short = F.col("short")
    is_other_class = F.col("foreign")
    use_short = F.sum(F.when(is_short, F.col("load"))) < F.sum(
        F.when(is_other_class, F.col("load"))
    )
    hubs = members.groupBy("hub").agg(
        use_short.alias("by_length"), F.count("*").alias("n")
    )
    is_outside = (
        F.when(F.col("by_length"), is_short).otherwise(is_other_class).alias("outside")
    )
    joined = lookup(members, stored(hubs), ["hub"], "inner", counts="n")
    return stored(joined.select("hub", "doc", "load", "label", is_outside))
