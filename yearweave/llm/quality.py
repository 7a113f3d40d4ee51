"""Document-level and host-level quality rules, implemented with DataFrame operations only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import evaluate_once
from yearweave.llm.corpus import (
    WHITESPACE,
    Corpus,
    index_array,
    join_by_doc,
    let,
    repartition_if_small,
    stored,
    text_or_empty,
    split_on_whitespace,
)
from yearweave.operators.balance import lookup

# Characters that indicate leftover markup.
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Bounds on the strength of the prior, as an equivalent number of documents.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1_000.0

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and flag each document based on its text and its host's failure rate.

    Adds the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in repeated trigrams), as well as:

    - `base_failed`: the text has fewer than `min_words` words, or more than `max_repeat_percent`
      percent of its words are repeated;
    - `host_failure_rate`: the host's fraction of failed documents, smoothed as in `score_hosts`;
    - `kept`: the document passed and its host was not rejected.

    `host` is the column to group by; use `extract_host` to derive one from URLs. Documents with a
    null host are evaluated on their text alone. Null or empty text has zero words. Duplicate rows
    each count towards their host's statistics.
    """
    corpus = Corpus(docs)
    texts = corpus.rows.select(
        "doc", F.col("rest")[host].cast("string").alias("host"), "text"
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics = stored(_compute_quality_metrics(repartition_if_small(texts))).withColumn(
        "base_failed", failed
    )

    host_scores = score_hosts(metrics, min_relative_pass_rate)
    scored = lookup(metrics, host_scores, ["host"], counts="n_docs")
    return corpus.restore(
        join_by_doc(corpus.rows, scored),
        **{name: name for name in (*_METRIC_COLUMNS, "base_failed")},
        kept=~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False)),
        host_failure_rate="failure_rate",
    )


def score_hosts(docs: DataFrame, min_relative_pass_rate: float = 0.5) -> DataFrame:
    """Return `n_docs`, `n_failed`, a smoothed `failure_rate` and `rejected` for each `host`.

    Failures are counted from `base_failed`. The rate is the posterior mean under a beta prior
    fitted to all hosts, so a small host is not rejected for a few bad documents. A host is rejected
    if its pass rate is below `min_relative_pass_rate` times the average host's pass rate.
    """
    by_host = docs.filter(F.col("host").isNotNull()).groupBy("host")
    counts = by_host.agg(
        F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    counts = stored(counts)
    mean, strength = fit_beta_prior(counts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    rejected = 1 - rate < min_relative_pass_rate * (1 - mean)
    return counts.withColumns({"failure_rate": rate, "rejected": rejected})


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and strength (alpha + beta).

    Uses the method of moments. Hosts are weighted equally so that large ones do not dominate.
    Sampling variance is subtracted; the less variance remains, the stronger the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = counts.select(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs")))
    mean, variance, mean_inverse_n = moments.first()
    if not variance or mean_inverse_n == 1:
        return mean or 0.0, MAX_PRIOR_DOCS
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_DOCS
    return mean, min(max(strength, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _compute_quality_metrics(texts: DataFrame) -> DataFrame:
    text, words = text_or_empty(), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    counts = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        _count_repeat_words(words),
    )
    return texts.withColumn("words", evaluate_once(split_on_whitespace(text))).select(
        "doc",
        "host",
        *(
            count.cast("long").alias(name)
            for name, count in zip(_METRIC_COLUMNS, counts)
        ),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, using array sorts within each row.

    Sorting trigram hashes, with the position packed into the low bits, finds candidates cheaply.
    The candidates are then sorted by their text to rule out hash collisions, so the count is exact.
    """

    def trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    hashed = F.transform(
        index_array(F.size(words) - 2),
        lambda pos: F.shiftleft(F.xxhash64(*trigram(pos)), 32) + pos,
    )
    candidates = F.transform(
        _values_with_duplicate_keys(hashed, lambda key: F.shiftright(key, 32)),
        lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
    )
    trigrams = F.transform(
        candidates,
        lambda pos: F.struct(
            F.concat_ws(" ", *trigram(pos)).alias("words"), pos.alias("at")
        ),
    )
    repeated = _values_with_duplicate_keys(trigrams, lambda entry: entry["words"])
    covered = F.transform(
        repeated, lambda entry: F.sequence(entry["at"], entry["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
