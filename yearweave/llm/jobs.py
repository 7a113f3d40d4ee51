"""Jobs that apply the corpus operators to the `documents` table and return a per-document report."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.llm.corpus import text_or_empty
from yearweave.llm.decontamination import find_contamination
from yearweave.llm.importance import importance_resample
from yearweave.llm.line_dedup import remove_repeated_lines
from yearweave.llm.mixing import round_robin_weights, mix_sources
from yearweave.llm.near_dedup import find_near_duplicates
from yearweave.llm.quality import apply_quality_rules
from yearweave.llm.sharding import assign_shards
from yearweave.llm.simhash import find_simhash_duplicates
from yearweave.llm.substring_dedup import remove_repeated_words
from yearweave.llm.suffix_dedup import remove_repeated_bytes
from yearweave.llm.token_counts import Vocabulary, count_tokens
from yearweave.llm.token_files import read_documents, write_token_files
from yearweave.sources.tables import read_table
from yearweave.workspace import get_work_folder


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "is_duplicate")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model with 32,000 pieces."""
    vocabulary = Vocabulary.load(_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_tokens")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 contiguous shards of nearly equal byte size."""
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and hash the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of two or more lines and single lines over 50 words, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_lines(
        docs, min_lines=2, gram_lines=1, long_line_words=50
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark items and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text and the failure rate of its source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2 and 3, and report each document's shards and positions."""
    docs = read_table(spark, data_dir, "documents")
    report = mix_sources(docs, round_robin_weights(docs), min_shards=16).account
    placement_cols = (
        F.col(f"draws.{name}").alias(f"{name}s") for name in ("shard", "position")
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", *placement_cols
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Arrow files, then read them back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    folder = get_work_folder(spark, output_dir, "tokens")
    tokenizer_file = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    write_token_files(docs, folder, tokenizer_file, end_id=1, by_word=True)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", checksum)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and its connected component within Hamming distance 2."""
    components = find_simhash_duplicates(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "fingerprint", "component_id")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the sampled 5%."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scored = importance_resample(docs, benchmark)
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def _tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
