"""Find all pairs of strings within a small edit distance, without a cross join.

If two strings are within k edits, their segments at the same positions become equal after deleting
at most k characters from each. Strings are therefore split into segments and joined on these
deletion variants. Any single segment finds every match, so each string uses only its most selective
one, and substrings common to many names never cause a large join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.operators.balance import lookup, spread
from yearweave.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Variants per segment grow combinatorially, so shorter segments are used above `MAX_EDIT_DISTANCE`.
_STRETCH, _SHORT_STRETCH = 16, 12


def find_fuzzy_matches(
    texts: DataFrame, candidates: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each `text` and `match` within `max_edits`, with their Levenshtein `distance`.

    Both inputs are single-column DataFrames of distinct strings.
    """
    text_variants = materialize(
        _generate_deletion_variants(texts.toDF("text"), max_edits, overhang=0)
    )
    # A shorter match may end before the text's last segment, so it needs an empty segment there.
    candidate_variants = _generate_deletion_variants(
        candidates.toDF("text"), max_edits, overhang=max_edits
    )
    candidate_variants = materialize(
        candidate_variants.join(text_variants, "form", "left_semi").select(
            "form", F.col("text").alias("match")
        )
    )
    rarest_segments = (
        text_variants.join(candidate_variants.groupBy("form").count(), "form", "left")
        .groupBy("text", "stretch")
        .agg(F.sum(F.zeroifnull("count")).alias("candidates"))
        .groupBy("text")
        .agg(F.min(F.struct("candidates", "stretch"))["stretch"].alias("stretch"))
    )
    return (
        text_variants.join(rarest_segments, ["text", "stretch"], "left_semi")
        .join(candidate_variants, "form")
        .select("text", "match")
        .distinct()
        .withColumn("distance", F.levenshtein("text", "match", max_edits))
        .filter(F.col("distance") >= 0)
    )


def find_substring_matches(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each `text` with every non-empty `match` it contains.

    Both inputs are single-column DataFrames of strings. Each text's substrings serve as join keys,
    so the cost does not grow with the product of the input sizes.
    """
    candidates = candidates.toDF("match").filter("match != ''")
    max_length = candidates.select(F.max(F.length("match"))).first()[0] or 1
    start = F.col("start")
    n_remaining = F.length("text") - F.col("start") + 1
    return (
        spread(texts.toDF("text").filter("text != ''"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .withColumn(
            "length",
            F.explode(F.sequence(F.lit(1), F.least(n_remaining, F.lit(max_length)))),
        )
        .select("text", F.substring("text", start, F.col("length")).alias("match"))
        .transform(lookup, candidates, ["match"], "left_semi")
        .select("text", "match")
        .distinct()
    )


def _generate_deletion_variants(
    texts: DataFrame, max_edits: int, overhang: int
) -> DataFrame:
    """Hash every variant (`form`) of each segment (`stretch`) with up to `max_edits` deletions."""
    segment_length = _STRETCH if max_edits <= MAX_EDIT_DISTANCE else _SHORT_STRETCH
    last_start = F.greatest(F.length("text") + overhang, F.lit(1))
    variants = (
        spread(texts)
        .withColumn(
            "stretch",
            F.explode(F.sequence(F.lit(1), last_start, F.lit(segment_length))),
        )
        .withColumn("piece", F.substring("text", F.col("stretch"), segment_length))
        .withColumn("deleted", F.length("piece") + 1)
    )
    # Position 0 deletes nothing. Deletion positions decrease, so no combination is generated twice.
    positions = F.sequence(F.lit(0), F.greatest(F.col("deleted") - 1, F.lit(0)))
    for _ in range(max_edits):
        variants = variants.withColumn("deleted", F.explode(positions))
        variants = variants.withColumn("piece", _delete_char_at("piece", "deleted"))
    return variants.select(
        "text", "stretch", F.xxhash64("stretch", "piece").alias("form")
    )


def _delete_char_at(text_col: str, position_col: str) -> Column:
    return F.concat(
        F.left(text_col, F.col(position_col) - 1),
        F.substr(text_col, F.col(position_col) + 1),
    )
