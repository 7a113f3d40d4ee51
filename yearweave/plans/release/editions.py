"""Replace the current release in a folder with a new version of the panel."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.operators import catalog
from yearweave.plans.release import artifacts
from yearweave.sources import csv_files, json_files
from yearweave.sources.releases import Draft, Release

log = logging.getLogger(__name__)

_DATA_WRITERS = {"data_csv": csv_files.write_csv, "data_json": json_files.write_json}


def publish_catalog_entry(
    panel_df: DataFrame,
    metadata_df: DataFrame,
    index_df: DataFrame,
    entry_key: tuple[str, str, str],
    output_dir: str | None,
) -> tuple[str, Release] | None:
    """Publish a panel listed in the catalog under `entry_key`: (channel, namespace, dataset).

    Returns the entry's catalog path and the new release. If the entry is missing or the codebook
    does not match the panel, logs the reason, writes nothing and returns None.
    """
    source_path = catalog.get_latest_path(index_df, *entry_key)
    if source_path is None:
        log.error("Nothing published: the catalog has no entry %s", "/".join(entry_key))
        return None
    try:
        return source_path, artifacts.publish(panel_df, metadata_df, output_dir)
    except artifacts.CodebookMismatch as exc:
        log.error("Nothing published: %s", exc)
        return None


def stage_data_artifacts(panel_df: DataFrame, root: str, *artifact_names: str) -> Draft:
    """Stage `data_csv`, `data_json` or both in a draft that is not yet visible to readers."""
    draft = Draft(panel_df.sparkSession, root, panel_df)
    draft.add(
        **{name: partial(_DATA_WRITERS[name], panel_df) for name in artifact_names}
    )
    return draft


def publish_data_artifacts(panel_df: DataFrame, root: str) -> Release:
    """Publish the panel's CSV and JSON atomically, reusing output an interrupted run completed."""
    stage_data_artifacts(panel_df, root, *_DATA_WRITERS).publish()
    return Release(panel_df.sparkSession, root)


def summarize_data_artifacts(spark: SparkSession, release: Release) -> DataFrame:
    """Return `countries`, `records` and `latest_year` for each data `artifact` in a release."""
    documents_df = json_files.read_json(spark, release.folder("data_json"))
    artifact_dfs = {
        "data_csv": csv_files.read_csv(spark, release.folder("data_csv")),
        "data_json": documents_df.select("country", F.explode("years").alias("year")),
    }
    summary_dfs = (
        df.agg(
            F.lit(artifact).alias("artifact"),
            F.count_distinct("country").alias("countries"),
            F.count("*").alias("records"),
            F.max("year").alias("latest_year"),
        )
        for artifact, df in artifact_dfs.items()
    )
    return reduce(DataFrame.union, summary_dfs)
