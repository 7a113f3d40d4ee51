"""Deduplicate runs of lines by winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the minimum hash in each sliding
window of hashes. This guarantees that identical runs of lines share a fingerprint at the same offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import evaluate_once
from yearweave.llm.corpus import WHITESPACE, Corpus, index_array, let, stored
from yearweave.llm.spans import kept_elements, with_span_bounds
from yearweave.operators.balance import lookup


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    long_line_words: int | None = None,
) -> DataFrame:
    """Remove every run of at least `min_lines` lines that has an earlier occurrence in the corpus.

    The earlier occurrence may start in a previous document or in the same one, so the first
    occurrence is kept. Lines are split on line feeds and compared by 64-bit hash without
    normalization. Blank lines neither count towards nor break a run; those inside a removed run are
    removed with it. Each fingerprint covers `gram_lines` lines, which only affects performance. A
    line with more than `long_line_words` words counts as a run on its own.

    Adds `n_lines` and `n_removed`, both including blank lines, and replaces `text` with the remaining
    lines. A null or empty text has no lines and is left unchanged.
    """
    if min_lines < 1 or gram_lines < 1:
        raise ValueError("min_lines and gram_lines must be at least 1")
    if long_line_words is not None and long_line_words < 0:
        raise ValueError("long_line_words must not be negative")
    gram_lines = min(gram_lines, min_lines)
    corpus = Corpus(docs)
    fingerprints = stored(_winnow(corpus.texts, min_lines, gram_lines))
    runs = stored(
        _extend(
            _find_later_occurrences(fingerprints, "fingerprint"), min_lines, gram_lines
        )
    )

    # A run that does not match at the fingerprint's first occurrence may still match at a later one.
    candidates = runs.filter("NOT matched").select("run", "doc", "start", "stop")
    if long_line_words is not None:
        candidates = candidates.unionByName(
            stored(_long_lines(corpus.texts, long_line_words))
        )
    extra_duplicates = _find_later_occurrences(candidates, "run")
    spans = runs.filter("matched").unionByName(
        extra_duplicates, allowMissingColumns=True
    )

    df = with_span_bounds(corpus.rows, spans).withColumn(
        "lines", evaluate_once(_split_lines())
    )
    df = df.withColumn("kept", kept_elements(F.col("lines")))
    return corpus.restore(
        df,
        text=F.when(F.col("text").isNotNull(), F.array_join("kept", "\n")),
        n_lines=F.size("lines").cast("long"),
        n_removed=(F.size("lines") - F.size("kept")).cast("long"),
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _long_lines(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each line with more than `n_words` words as a single-line run."""
    space = f"[{WHITESPACE}]"
    non_space = f"[^{WHITESPACE}]"
    is_long = F.col("line").rlike(
        f"^{space}*+(?:{non_space}++{space}++){{{n_words}}}+{non_space}"
    )
    lines = texts.select(
        "doc", F.posexplode(_split_lines()).alias("start", "line")
    ).filter(is_long)
    run = F.array(F.xxhash64("line")).alias("run")
    return lines.select(run, "doc", "start", (F.col("start") + 1).alias("stop"))


def _winnow(texts: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Return one row per selected fingerprint, with the lines of all runs that selected it.

    `hashes` and `numbers` hold the hashes and line numbers of those lines, and `before` is the number
    of them that precede the fingerprint.
    """
    window_size = min_lines - gram_lines + 1
    hashed_lines = F.transform(
        _split_lines(),
        lambda line, line_number: F.when(
            line.rlike(f"[^{WHITESPACE}]"),
            F.struct(F.xxhash64(line).alias("hash"), line_number.alias("number")),
        ),
    )
    df = texts.select(
        "doc", evaluate_once(F.array_compact(hashed_lines)).alias("lines")
    )
    unzipped = F.inline(F.array(F.struct("lines.hash", "lines.number")))
    df = df.select("doc", unzipped.alias("hash", "number"))

    gram_hashes = F.transform(
        index_array(F.size("hash") - gram_lines + 1),
        lambda i: F.xxhash64(F.slice("hash", i + 1, gram_lines)),
    )

    def select_positions(hashes: Column) -> Column:
        def window_argmin(run_start: Column) -> Column:
            window = F.slice(hashes, run_start + 1, window_size)
            return (
                run_start
                + F.array_position(window, F.array_min(window)).cast("int")
                - 1
            )

        return F.transform(index_array(F.size(hashes) - window_size + 1), window_argmin)

    def build_fingerprint(position: Column, run_start: Column) -> Column:
        selected = F.col("chosen")
        n_runs = F.size(
            F.filter(
                F.slice(selected, run_start + 1, window_size), lambda x: x == position
            )
        )
        fingerprint = F.struct(
            F.xxhash64(F.slice("hash", position + 1, gram_lines)).alias("fingerprint"),
            F.col("number")[position].alias("start"),
            (position - run_start).alias("before"),
            F.slice("hash", run_start + 1, n_runs + min_lines - 1).alias("hashes"),
            F.slice("number", run_start + 1, n_runs + min_lines - 1).alias("numbers"),
        )
        return F.when(~F.get(selected, run_start - 1).eqNullSafe(position), fingerprint)

    df = df.withColumn("chosen", evaluate_once(let(gram_hashes, select_positions)))
    return df.select(
        "doc", F.inline(F.array_compact(F.transform("chosen", build_fingerprint)))
    )


def _find_later_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Return all but the earliest row for each key, with that earliest row attached as `first`.

    The earliest row is found by partial aggregation, and the join salts skewed keys.
    """
    other_cols = [name for name in df.columns if name not in (key, "doc", "start")]
    earliest = F.min(F.struct("doc", "start", *other_cols)).alias("first")
    first_occurrences = (
        df.groupBy(key).agg(earliest, F.count("*").alias("count")).filter("count > 1")
    )
    joined = lookup(df, stored(first_occurrences), [key], "inner", counts="count").drop(
        "count"
    )
    return joined.filter("doc != first.doc OR start != first.start")


def _extend(matches: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Extend each match in both directions, and flag which surrounding runs lie entirely within it."""

    def count_matching_lines(offsets: Column) -> Column:
        is_equal = F.transform(
            offsets,
            lambda offset: F.get("hashes", F.col("before") + offset).eqNullSafe(
                F.get("first.hashes", F.col("first.before") + offset)
            ),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    n_backward = count_matching_lines(
        F.transform(index_array(F.lit(min_lines - gram_lines)), lambda i: -i - 1)
    )
    n_forward = count_matching_lines(index_array(F.lit(min_lines)))
    extended = matches.select(
        "doc",
        "hashes",
        "numbers",
        (F.col("before") - n_backward).alias("equal_from"),
        (F.col("before") + n_forward).alias("equal_to"),
    )
    run_start = F.col("at")
    return extended.withColumn(
        "at", F.explode(index_array(F.size("hashes") - min_lines + 1))
    ).select(
        "doc",
        F.col("numbers")[run_start].alias("start"),
        (F.col("numbers")[run_start + min_lines - 1] + 1).alias("stop"),
        F.slice("hashes", run_start + 1, min_lines).alias("run"),
        (
            (run_start >= F.col("equal_from"))
            & (run_start + min_lines <= F.col("equal_to"))
        ).alias("matched"),
    )
