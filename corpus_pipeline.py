"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All but
the last preserve the input columns. Nulls, empty and long texts, duplicate rows and empty tables
are handled as documented in `yearweave.llm`. Extra columns pass through unchanged, except that the
last stage overwrites any existing `size`, `shard` and `slot` columns.
"""

from pyspark.sql import DataFrame, SparkSession

from yearweave.llm.corpus import pack_columns, stored, unpack_columns
from yearweave.llm.decontamination import find_contamination
from yearweave.llm.mixing import round_robin_weights, mix_sources
from yearweave.llm.near_dedup import find_near_duplicates
from yearweave.llm.quality import apply_quality_rules
from yearweave.llm.sharding import assign_shards
from yearweave.sources.tables import read_table

N_SHARDS = 16


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null or repetitive documents, and all documents from low-quality sources."""
    return unpack_columns(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept"),
        docs.columns,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates, identical rows included."""
    return unpack_columns(
        find_near_duplicates(_pack_passthrough_columns(docs)).filter(
            "NOT is_duplicate"
        ),
        docs.columns,
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_columns(flagged_df.filter("NOT contaminated"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources so their word counts follow round-robin weights of 1, 2 and 3.

    Rows are returned and stored in the shuffled order of the mix.
    """
    mix_result = mix_sources(
        _pack_passthrough_columns(docs), round_robin_weights(docs), min_shards=N_SHARDS
    )
    return unpack_columns(mix_result.documents, docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the rows into shards of nearly equal size, preserving their stored order."""
    return assign_shards(docs, N_SHARDS, keep_order=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the other columns so results cannot overwrite them."""
    return pack_columns(docs).select("rest.doc_id", "text", "rest.source", "rest")
