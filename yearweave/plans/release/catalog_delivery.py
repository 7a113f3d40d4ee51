"""Validate the entries of a published catalog from their files, and deliver those that pass."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearweave.operators import release_checks
from yearweave.operators.catalog import ENTRY_KEY_COLUMNS
from yearweave.plans.release import addresses, catalog_entries
from yearweave.sources import csv_files
from yearweave.sources.store import Store
from yearweave.workspace import materialize


def validate_published_entries(store: Store) -> DataFrame:
    """Run the five release checks on each published `entry`, using only its data and codebook CSV."""
    fields = F.col("fields")
    is_header = F.col("at") == 0
    data_stats_df = (
        catalog_entries.read_records(store, "data_csv")
        .groupBy("entry")
        .agg(
            F.first(F.when(is_header, fields), ignorenulls=True).alias("data_columns"),
            *release_checks.row_violations(
                F.when(~is_header, fields[0]),
                ~is_header & (csv_files.count_filled(fields) == 0),
            ),
        )
    )
    codebook_rows_df = catalog_entries.read_records(store, "codebook_csv").filter(
        ~is_header
    )
    codebooks_df = codebook_rows_df.groupBy("entry").agg(
        F.collect_set(fields[0]).alias("codebook_columns")
    )
    stats_df = data_stats_df.join(codebooks_df, "entry", "left")
    stats_df = stats_df.withColumn(
        "codebook_columns", F.coalesce("codebook_columns", F.array())
    )
    return release_checks.verdicts(stats_df, ["entry"])


def deliver(store: Store, destination: str) -> DataFrame:
    """Deliver the data files of every valid entry, and return a report on all entries in the store.

    Each entry is delivered to `data/<channel>/<namespace>/<dataset>/current.json`. An entry that
    fails a check gets the status `held` and is not written, so readers still see its previous
    delivery. Names containing a slash can map two entries to the same address. In that case neither
    is delivered, and both get the status `address_clash`.
    """
    failed_checks = F.sort_array(
        F.collect_list(F.when(~F.col("passed"), F.col("check_name")))
    )
    checks_df = (
        validate_published_entries(store)
        .groupBy("entry")
        .agg(failed_checks.alias("failed_checks"))
    )
    is_valid = F.array_size("failed_checks") == 0
    address = F.concat_ws("/", F.lit("data"), *ENTRY_KEY_COLUMNS, F.lit("current.json"))
    has_unique_address = F.count_if(is_valid).over(Window.partitionBy(address)) == 1
    status_if_valid = F.when(has_unique_address, "delivered").otherwise("address_clash")
    status = (
        F.when(is_valid, status_if_valid)
        .when(~is_valid, "held")
        .otherwise(F.col("status"))
    )
    entries_df = (
        store.read("index")
        .join(checks_df, "entry", "left")
        .withColumn("status", status)
    )
    is_deliverable = F.col("status") == "delivered"
    entries_df = materialize(
        entries_df.withColumn("address", F.when(is_deliverable, address))
    )
    deliverable_df = entries_df.filter(is_deliverable).select("entry", "address")

    def read_artifact_files(artifact: str) -> DataFrame:
        files_df = catalog_entries.read_files(store, artifact, deliverable_df)
        return files_df.withColumn("artifact", F.lit(artifact))

    # Each file is uploaded by the task that reads it, so file contents are never shuffled.
    parts_df = reduce(DataFrame.union, map(read_artifact_files, addresses.EXTENSIONS))
    delivery = addresses.deliver_parts(parts_df, destination)

    is_csv = F.col("artifact") == "data_csv"
    summary_df = (
        addresses.summarize_listed_files(delivery.addresses, destination)
        .groupBy("address")
        .agg(
            F.sum(F.when(is_csv, F.col("records"))).alias("records"),
            F.zeroifnull(F.sum(F.when(~is_csv, F.col("records")))).alias("countries"),
            F.sum(F.when(is_csv, F.col("filled_cells"))).alias("filled_cells"),
        )
    )
    counts_df = deliverable_df.join(summary_df, "address").drop("address")
    return entries_df.join(counts_df, "entry", "left").select(
        *ENTRY_KEY_COLUMNS,
        "source_path",
        "status",
        "failed_checks",
        *summary_df.columns,
    )
