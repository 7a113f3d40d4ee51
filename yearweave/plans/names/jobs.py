"""Entity name validation and resolution jobs that guard against data loss and double counting."""

from pyspark.sql import DataFrame, SparkSession

from yearweave.operators import linkage, names
from yearweave.sources.tables import read_table, read_tables

_NAME_COLUMNS = {"panel": "country", "observations": "entity", "memberships": "country"}


def check_deprecated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deprecated names still used in the panel, observations or group memberships."""
    names_by_table = {
        table_name: read_table(spark, data_dir, table_name).select(name_column)
        for table_name, name_column in _NAME_COLUMNS.items()
    }
    return names.check_deprecated_names(
        names_by_table, read_table(spark, data_dir, "aliases")
    )


def check_alias_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that match after trimming and ignoring case but map to different entities."""
    return names.check_alias_clashes(read_table(spark, data_dir, "aliases"))


def check_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find memberships with unknown groups, unknown entities, aggregates or duplicate countries."""
    tables = read_tables(spark, data_dir, "memberships", "entities", "country_groups")
    return names.check_memberships(*tables)


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to its current name and detect cycles."""
    return names.resolve_rename_chains(
        *read_tables(spark, data_dir, "aliases", "entities")
    )


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown names, each with a registered name within edit distance 2, if one exists."""
    tables = read_tables(spark, data_dir, "observations", "aliases", "entities")
    return names.suggest_aliases(*tables)


def assign_unknown_names(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Match each edition's unknown names one-to-one to the countries missing from that edition."""
    tables = read_tables(spark, data_dir, "observations", "aliases", "entities")
    return names.assign_unknown_names(*tables, max_edits)


def match_entities_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unknown names to registered countries using both series values and name similarity."""
    tables = read_tables(
        spark, data_dir, "observations", "aliases", "entities", "panel"
    )
    return linkage.match_entities(*tables)
