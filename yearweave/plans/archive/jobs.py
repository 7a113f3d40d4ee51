"""Jobs over the archive of exported releases, each of which has its own schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.operators import archive, release_checks, release_diff, succession
from yearweave.operators.sum_search import MAX_SETS
from yearweave.sources.store import save_tables
from yearweave.sources.tables import read_table


def read_archived_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every archived data CSV into typed rows and quarantine malformed lines."""
    records_df = archive.parse_typed_records(
        _read_releases(spark, data_dir).select("release_id", "data_csv")
    )
    malformed_df = records_df.filter("status != 'ok'").select(
        "release_id", "line_no", "status", "line"
    )
    save_tables(spark, output_dir, csv_quarantine=malformed_df)
    return records_df.select(
        "release_id", "line_no", "status", "country", "year", "iso_code", "cells"
    )


def read_archived_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every archived JSON export to one row per value and quarantine malformed exports."""
    country_json_df = archive.split_json_by_country(_read_releases(spark, data_dir))
    store = save_tables(
        spark, output_dir, json_quarantine=archive.find_json_errors(country_json_df)
    )
    valid_df = country_json_df.join(
        store.read("json_quarantine"), "release_id", "left_anti"
    )
    return archive.parse_json_cells(valid_df).select(
        "release_id",
        "country",
        "iso_code",
        "record_no",
        F.col("year").cast("int"),
        F.explode("cells").alias("indicator", "value"),
    )


def read_archived_codebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived codebook into rows, preserving line breaks inside fields."""
    return archive.parse_codebook_entries(
        _read_releases(spark, data_dir).select("release_id", "codebook_csv")
    )


def validate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five release checks on every archived release."""
    releases_df = _read_releases(spark, data_dir)
    records_df = archive.parse_valid_records(
        releases_df.select("release_id", "data_csv")
    )
    return release_checks.check_summary(
        archive.extract_column_names(releases_df), records_df
    )


def list_release_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column, row and entity that causes an archived release to fail a check."""
    releases_df = _read_releases(spark, data_dir)
    records_df = archive.parse_valid_records(
        releases_df.select("release_id", "data_csv")
    )
    records_df = records_df.withColumns(
        {"position": F.col("line_no"), "year_text": F.get("fields", 1)}
    )
    return release_checks.list_offenders(
        archive.extract_column_names(releases_df), records_df
    )


def check_codebook_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions where column names differ between a release's codebook and its data."""
    return release_checks.check_codebook_order(
        archive.extract_column_names(_read_releases(spark, data_dir))
    )


def check_formats_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each release's CSV and JSON exports contain the same values."""
    return release_diff.compare_formats(_read_releases(spark, data_dir))


def release_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and countries that each release adds or removes."""
    releases_df = _read_releases(spark, data_dir)
    return release_diff.build_changelog(
        releases_df, release_diff.pair_consecutive_releases(releases_df)
    )


def release_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and revised values per release and column."""
    return release_diff.count_value_changes(_read_releases(spark, data_dir))


def detect_entity_splits(
    spark: SparkSession, data_dir: str, exhaustive: bool = False
) -> DataFrame:
    """Classify each removed entity as renamed, split, merged or dropped, based on its values.

    An `exhaustive` search leaves no entity `unresolved`, but may take exponential time.
    """
    return succession.classify_removed_entities(
        _read_releases(spark, data_dir), None if exhaustive else MAX_SETS
    )


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_archive")
