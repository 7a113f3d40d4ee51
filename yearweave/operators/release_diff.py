"""Compare a release's CSV and JSON files, and each release with the previous one.

Both sides of a comparison are paired in a single aggregation by release, country and year, so even
a very large release is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.csv_text import csv_header
from yearweave.operators import archive as archived
from yearweave.operators.ordering import with_row_number

# CSV rounding error (half a unit of the third decimal) plus a margin for floating-point error.
ROUNDING_TOLERANCE = 0.00055

_RECORD_KEYS = ("release_id", "country", "year")


def pair_consecutive_releases(archive: DataFrame) -> DataFrame:
    """Return `release_id`, `previous_id` and `dataset` for each release that has a predecessor."""
    releases = archive.select("release_id", "dataset", "version")
    numbered = with_row_number(releases, ["version", "release_id"], group=["dataset"])
    previous = numbered.select(
        "dataset",
        (F.col("position") + 1).alias("position"),
        F.col("release_id").alias("previous_id"),
    )
    return numbered.join(previous, ["dataset", "position"]).select(
        "release_id", "previous_id", "dataset"
    )


def build_changelog(archive: DataFrame, release_pairs: DataFrame) -> DataFrame:
    """List the columns and countries added or removed by each release in `release_pairs`."""
    files = _select_files_to_compare(archive, release_pairs)
    header = csv_header(F.col("data_csv"))
    columns = files.select(
        "roles", F.lit("column").alias("kind"), F.explode(header).alias("name")
    )
    countries = archived.parse_valid_records(files).filter(F.col("country") != "")
    names = columns.union(countries.select("roles", F.lit("country"), "country"))
    change = F.concat("kind", F.when(F.col("in_first"), "_removed").otherwise("_added"))
    return (
        names.select(F.inline("roles"), "kind", "name")
        .groupBy(*release_pairs.columns, "kind", "name")
        .agg(
            F.max("is_first").alias("in_first"),
            F.max(~F.col("is_first")).alias("in_second"),
        )
        .filter(F.col("in_first") != F.col("in_second"))
        .select(*release_pairs.columns, change.alias("change"), "name")
    )


def compare_consecutive_cells(
    archive: DataFrame, release_pairs: DataFrame
) -> DataFrame:
    """Return each cell's value in the previous release (`first`) and the current one (`second`)."""
    records = archived.parse_csv_cells(_select_files_to_compare(archive, release_pairs))
    return _pair_cells(records.select("*", F.inline("roles")))


def count_value_changes(archive: DataFrame) -> DataFrame:
    """Count added, removed, revised and unchanged cells per release and column."""
    old_value = F.col("first")
    new_value = F.col("second")
    return (
        compare_consecutive_cells(archive, pair_consecutive_releases(archive))
        .groupBy("release_id", "column_name")
        .agg(
            F.count_if(old_value.isNull()).alias("added"),
            F.count_if(new_value.isNull()).alias("removed"),
            F.count_if(old_value != new_value).alias("revised"),
            F.count_if(old_value == new_value).alias("unchanged"),
            F.max(F.when(old_value != new_value, F.abs(new_value - old_value))).alias(
                "largest_change"
            ),
        )
    )


def compare_formats(archive: DataFrame) -> DataFrame:
    """Report whether each release's CSV and JSON cells match, with mismatch counts."""
    json_fragments = archived.split_json_by_country(archive)
    documents = json_fragments.filter(F.col("country").isNull())
    csv_cells = archived.parse_csv_cells(archive.select("release_id", "data_csv"))
    json_cells = archived.parse_json_cells(json_fragments).select(csv_cells.columns)
    paired_cells = _pair_cells(
        csv_cells.withColumn("is_first", F.lit(True)).union(
            json_cells.select("*", F.lit(False))
        )
    )
    csv_value = F.col("first")
    json_value = F.col("second")
    mismatches = {
        "only_csv": json_value.isNull(),
        "only_json": csv_value.isNull(),
        "differing": (csv_value != json_value)
        & (F.abs(csv_value - json_value) > ROUNDING_TOLERANCE),
    }
    mismatch_counts = paired_cells.groupBy("release_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in mismatches.items())
    )
    error = F.col("fault")
    status = F.coalesce(
        error, F.when(F.greatest(*mismatches) > 0, "differ").otherwise("agree")
    )
    count_cols = [
        F.when(error.isNull(), F.zeroifnull(name)).alias(name) for name in mismatches
    ]
    return documents.join(mismatch_counts, "release_id", "left").select(
        "release_id", status.alias("status"), *count_cols
    )


def _select_files_to_compare(archive: DataFrame, release_pairs: DataFrame) -> DataFrame:
    """Return each compared `data_csv` once, with its one or two `roles` (release pair and side)."""
    sides = release_pairs.select("*", F.explode(F.lit([True, False])).alias("is_first"))
    file_id = F.when(F.col("is_first"), F.col("previous_id")).otherwise(
        F.col("release_id")
    )
    role = F.struct(*sides.columns)
    roles = sides.groupBy(file_id.alias("file_id")).agg(
        F.collect_list(role).alias("roles")
    )
    files = archive.select(F.col("release_id").alias("file_id"), "data_csv")
    return files.join(roles, "file_id").drop("file_id")


def _pair_cells(records: DataFrame) -> DataFrame:
    """Pair the cell values from both sides, keeping the first record for duplicate keys."""

    def first_record_cells(side_condition: Column) -> Column:
        cells = F.min_by("cells", F.when(side_condition, F.col("record_no")))
        return F.coalesce(cells, F.create_map().cast("map<string,double>"))

    def pair_values(_: Column, first: Column, second: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"))

    pairs_by_column = F.map_zip_with(
        first_record_cells(F.col("is_first")),
        first_record_cells(~F.col("is_first")),
        pair_values,
    )
    return (
        records.groupBy(*_RECORD_KEYS)
        .agg(F.explode(pairs_by_column).alias("column_name", "pair"))
        .select(*_RECORD_KEYS, "column_name", "pair.*")
    )
