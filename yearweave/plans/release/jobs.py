"""Jobs that export, publish, validate and deliver releases.

Jobs that write output read it back to build their result. Rerunning a job replaces its output.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.functions.columns import column
from yearweave.operators import catalog, layout
from yearweave.plans.release import (
    artifacts,
    catalog_delivery,
    catalog_entries,
    changes,
    delivery,
    editions,
)
from yearweave.plans.release.gate import CheckedWriter
from yearweave.sources import csv_files, described, json_files, objects
from yearweave.sources.ordered_text import read_csv_records
from yearweave.sources.releases import Release
from yearweave.sources.store import Store, save_files, save_tables
from yearweave.sources.tables import read_panel_metadata, read_table, read_tables
from yearweave.workspace import (
    create_literal_df,
    materialize,
    new_shared_folder,
    get_work_folder,
    run_concurrently,
)

log = logging.getLogger(__name__)

# The panel's catalog key: channel, namespace and dataset.
PANEL_ENTRY = ("external", "emissions", "panel")

_CATALOG_NAME = "catalog"
_MANIFEST_SCHEMA = (
    "artifact string, source_path string, records bigint, filled_cells bigint"
)


def resolve_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the version to load for every dataset in the catalog, preferring a local copy."""
    return catalog.resolve_latest(read_table(spark, data_dir, "catalog_index"))


def publish_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest panel as CSV, JSON, codebook and sheets, and return counts for each.

    Writes nothing and returns no rows if the panel is not in the catalog or its codebook does not
    match.
    """
    panel_df, index_df = read_tables(spark, data_dir, "panel", "catalog_index")
    metadata_df = read_panel_metadata(spark, data_dir)
    if not (
        published := editions.publish_catalog_entry(
            panel_df, metadata_df, index_df, PANEL_ENTRY, output_dir
        )
    ):
        return create_literal_df(spark, [], _MANIFEST_SCHEMA)
    source_path, release = published
    return artifacts.manifest(spark, release).select(
        "artifact", F.lit(source_path).alias("source_path"), "records", "filled_cells"
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    channel: str | None = None,
    namespace: str | None = None,
    dataset: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Publish the latest version of the selected datasets, and report any that cannot be published.

    Content is read from each entry's path under `catalog_dir` if set, or from the release archive.
    """
    entry_filter = channel, namespace, dataset
    store = _publish_entries(spark, data_dir, output_dir, entry_filter, catalog_dir)
    return catalog_entries.describe_entries(store)


def deliver_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    destination: str | None = None,
    channel: str | None = None,
    namespace: str | None = None,
    dataset: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Publish the selected datasets, validate their files, and deliver those that pass.

    Each dataset gets its own address in `destination`. One that fails keeps its previous delivery.
    """
    entry_filter = channel, namespace, dataset
    store = _publish_entries(spark, data_dir, output_dir, entry_filter, catalog_dir)
    return catalog_delivery.deliver(
        store, destination or get_work_folder(spark, output_dir, "public")
    )


def validate_published_catalog(spark: SparkSession, release_dir: str) -> DataFrame:
    """Run the release checks on every entry of a published catalog, using only its files."""
    store = Store(spark, f"{release_dir}/{_CATALOG_NAME}")
    entry_keys_df = store.read("index").select("entry", *catalog.ENTRY_KEY_COLUMNS)
    return entry_keys_df.join(
        catalog_delivery.validate_published_entries(store), "entry"
    ).drop("entry")


def publish_table_with_metadata(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish any country-by-year Parquet table with embedded column metadata."""
    df, metadata_df = described.load_table_with_metadata(spark, table_dir)
    release = artifacts.publish(
        df, metadata_df.withColumn("dataset", F.lit(table_dir)), output_dir
    )
    return artifacts.manifest(spark, release)


def export_panel_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel as CSV in published order with three decimals, and return numbered records."""
    write = partial(csv_files.write_csv, read_table(spark, data_dir, "panel"))
    folder = save_files(spark, output_dir, "data_csv", write)
    return read_csv_records(spark, folder).withColumnRenamed("position", "line_no")


def export_panel_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel as one JSON line per country, and return a summary of each line."""
    write = partial(json_files.write_json, read_table(spark, data_dir, "panel"))
    folder = save_files(spark, output_dir, "data_json", write)
    return json_files.read_numbered_json(spark, folder).select(
        "country", "position", "iso_code", "years", "filled_cells", "document"
    )


def export_panel_codebook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel's codebook as CSV. Fails if a leading column has no metadata."""
    metadata_df = read_panel_metadata(spark, data_dir)
    artifacts.require_leading_columns(metadata_df)
    codebook_df = artifacts.prepare_codebook(
        read_table(spark, data_dir, "panel"), metadata_df
    )
    write = partial(csv_files.write_codebook, codebook_df)
    folder = save_files(spark, output_dir, "codebook_csv", write)
    return csv_files.read_numbered_codebook(spark, folder)


def validate_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel and its codebook as is, and run the release checks on the files."""
    store = _export_with_codebook(spark, data_dir, output_dir)
    return artifacts.validate_files(
        spark, *store.parts("data_csv"), *store.parts("codebook_csv")
    )


def validate_while_writing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel and its codebook, and run the release checks without reading them back."""
    store = _export_with_codebook(spark, data_dir, output_dir)
    return CheckedWriter(spark, store.notes["findings"]).summary()


def validate_published(spark: SparkSession, release_dir: str) -> DataFrame:
    """Run the release checks on a folder's current release, using only its files."""
    release = Release(spark, release_dir)
    data_path = release.folder("data_csv")
    codebook_path = release.folder("codebook_csv")
    return artifacts.validate_files(spark, data_path, codebook_path)


def list_release_violations(spark: SparkSession, release_dir: str) -> DataFrame:
    """List the check violations in a folder's current release, using only its files."""
    release = Release(spark, release_dir)
    data_path = release.folder("data_csv")
    codebook_path = release.folder("codebook_csv")
    return artifacts.list_file_offenders(spark, data_path, codebook_path)


def deliver_current_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    address: str = delivery.CURRENT_POINTER_PATH,
) -> DataFrame:
    """Deliver a folder's current release to a fixed address, and summarize the delivered files."""
    destination = output_dir or new_shared_folder(spark, "public")
    delivery.deliver(spark, Release(spark, release_dir), destination, address)
    artifact_files = delivery.get_current_files(spark, destination, address)
    file_counts = F.create_map(
        *(
            F.lit(item)
            for name in artifact_files
            for item in (name, len(artifact_files[name]))
        )
    )
    return artifacts.describe_files(spark, artifact_files).select(
        "artifact",
        F.lit(address).alias("address"),
        "records",
        "filled_cells",
        "latest_year",
        file_counts[F.col("artifact")].cast("bigint").alias("file_count"),
    )


def deliver_panel(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    address: str = delivery.CURRENT_POINTER_PATH,
) -> DataFrame:
    """Deliver the panel's CSV and JSON, uploading only the parts missing from the destination."""
    panel_df = read_table(spark, data_dir, "panel")
    return changes.deliver_changed_parts(
        panel_df, destination or new_shared_folder(spark, "public"), address
    )


def save_panel_with_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the panel with embedded metadata, and describe its columns using only the saved table."""
    panel_df = layout.normalize_missing(
        layout.order_columns(read_table(spark, data_dir, "panel"))
    )
    write = partial(
        described.write_table, panel_df, read_panel_metadata(spark, data_dir)
    )
    folder = save_files(spark, output_dir, "described_panel", write)
    saved_df, metadata_df = described.load_table_with_metadata(spark, folder)
    non_null_counts = saved_df.agg(
        F.array(*(F.count(column(name)) for name in saved_df.columns))
    ).scalar()
    return metadata_df.select(
        "position",
        "column_name",
        "title",
        "description_short",
        "unit",
        F.coalesce("origins.producer", F.array()).alias("producers"),
        F.element_at(non_null_counts, F.col("position")).alias("filled_cells"),
    )


def upload_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upload each dataset's latest data files byte for byte, and list the uploaded objects.

    The `exceptions` table in the destination's `report` store lists the keys that were `diverted`
    or are `stale`. A key is stale when an older JSON file remains because the latest release has none.
    """
    destination = output_dir or new_shared_folder(spark, "public")
    latest_df = catalog.get_latest_releases(
        read_table(spark, data_dir, "release_archive")
    )
    content_columns = [F.col("data_csv").alias("csv"), F.col("data_json").alias("json")]
    key = F.concat(F.lit("data/"), "dataset", F.lit("/data."), "extension")
    files_df = latest_df.unpivot(
        ["dataset", "release_id"], content_columns, "extension", "content"
    )
    files_df = files_df.select(key.alias("object_key"), "release_id", "content")
    uploads_df = materialize(objects.deliver(files_df, destination))

    exceptions_df = uploads_df.filter("state != 'delivered'")
    report_dir = f"{destination}/report"
    if has_exceptions := not exceptions_df.isEmpty():
        log.warning(
            "Some keys are diverted or stale; see the table exceptions in %s",
            report_dir,
        )
    if has_exceptions or Store(spark, report_dir).number:
        save_tables(spark, report_dir, exceptions=exceptions_df)
    return uploads_df.filter("state != 'stale'").drop("state", "stored_key")


def _publish_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    chosen: tuple[str | None, str | None, str | None],
    catalog_dir: str | None,
) -> Store:
    index_df = read_table(spark, data_dir, "catalog_index")
    latest_df = catalog.resolve_latest(catalog.select_entries(index_df, *chosen))
    if catalog_dir:
        content = catalog_entries.load_from_folder(latest_df, catalog_dir)
    else:
        archive_tables = read_tables(spark, data_dir, "release_archive", "column_meta")
        content = catalog_entries.load_from_archive(latest_df, *archive_tables)
    store = Store(spark, get_work_folder(spark, output_dir, _CATALOG_NAME))
    catalog_entries.publish(content, store)
    return store


def _export_with_codebook(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Write both CSV artifacts to a store, saving write-time check results in `notes["findings"]`."""
    panel_df = read_table(spark, data_dir, "panel")
    store = Store(spark, output_dir)
    store.notes["findings"] = {}
    writer = CheckedWriter(spark, store.notes["findings"])

    def write_data(folder: str) -> None:
        writer.write_data(
            csv_files.three_decimal_text(layout.sort_panel(panel_df)), folder
        )

    def write_codebook(folder: str) -> None:
        metadata_df = read_panel_metadata(spark, data_dir)
        writer.write_codebook(artifacts.prepare_codebook(panel_df, metadata_df), folder)

    run_concurrently(
        spark,
        partial(store.write_files, "data_csv", write_data),
        partial(store.write_files, "codebook_csv", write_codebook),
    )
    store.commit()
    return store
