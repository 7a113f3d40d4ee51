"""Deliver a published release to a fixed public address.

The address is a JSON manifest that lists the current files, with keys relative to the destination:

    {"release": "000002-...", "artifacts": {"data_csv": [{"key": ..., "size_bytes": ..., ...}]}}

Each release's files get their own keys, and the manifest is replaced atomically as the last step,
so it only ever lists fully delivered files from a single release.
"""

import json
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.plans.release.addresses import collect_file_lists
from yearweave.sources import files, objects
from yearweave.sources.ordered_text import file_sort_columns
from yearweave.sources.releases import Release
from yearweave.workspace import materialize

CURRENT_POINTER_PATH = "data/panel/current.json"
DELIVERED_ARTIFACTS = ("data_csv", "data_json", "sheet_data", "sheet_metadata")


def deliver(
    spark: SparkSession, release: Release, destination: str, address: str
) -> None:
    """Copy the release's public artifacts byte for byte, then update the manifest at `address`."""
    prefix = posixpath.join(posixpath.dirname(address), release.name)

    def list_part_files(artifact: str) -> DataFrame:
        return spark.read.load(release.folder(artifact), "binaryFile").select(
            F.lit(artifact).alias("artifact"),
            F.concat(F.lit(f"{prefix}/{artifact}/"), "_metadata.file_name").alias(
                "object_key"
            ),
            F.lit(files.get_executor_uri(spark, release.folder(artifact))).alias(
                "folder"
            ),
            "_metadata.file_name",
        )

    files_df = reduce(DataFrame.union, map(list_part_files, DELIVERED_ARTIFACTS))
    uploads_df = materialize(objects.copy(files_df, destination))
    parts_df = uploads_df.withColumn(
        "part", F.struct(*file_sort_columns(F.col("object_key")))
    )
    manifest = F.struct(
        F.lit(release.name).alias("release"), collect_file_lists(DELIVERED_ARTIFACTS)
    )
    manifest_df = parts_df.agg(
        F.lit(address).alias("object_key"), F.to_json(manifest).alias("content")
    )
    if objects.deliver(manifest_df, destination).first().stored_key != address:
        raise ValueError(f"{destination} cannot hold the address {address}")


def get_current_files(
    spark: SparkSession, destination: str, address: str
) -> dict[str, list[str]]:
    """Return the file paths that the manifest lists for each artifact, in read order."""
    artifact_files = json.loads(files.read_text(spark, f"{destination}/{address}"))[
        "artifacts"
    ]
    return {
        name: [f"{destination}/{file['key']}" for file in artifact_files[name]]
        for name in artifact_files
    }
