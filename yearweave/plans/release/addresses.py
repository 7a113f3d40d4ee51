"""Upload text parts under content-addressed keys, for any number of addresses at once.

An address is a JSON manifest that lists its parts in the format described in `delivery`. Each key
contains the part's SHA-256, so uploaded parts are immutable, existing parts are skipped, and an
interrupted run needs no checkpoint. Manifests are replaced only after all parts are uploaded.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import evaluate_once
from yearweave.sources import csv_files, json_files, objects
from yearweave.workspace import materialize

EXTENSIONS = {"data_csv": ".csv", "data_json": ".json"}

_LISTING_SCHEMA = "artifacts map<string, array<struct<key: string>>>"


class DeliveryResult(NamedTuple):
    """The result of `deliver_parts`."""

    addresses: DataFrame
    """Each `address` with the `stored_key` of its manifest in the destination."""
    sent: DataFrame
    """The `sent_bytes` uploaded per `address` and `artifact`, excluding existing parts."""


def deliver_parts(
    parts_df: DataFrame, destination: str, **manifest_fields: int
) -> DeliveryResult:
    """Upload each row's `content` and list it in its `address` manifest by `artifact` and `part`.

    `manifest_fields` are stored in every manifest so that the next delivery can read them.
    """
    extension = F.coalesce(
        *(F.when(F.col("artifact") == name, ext) for name, ext in EXTENSIONS.items())
    )
    prefix = F.regexp_replace("address", r"[^/]*\z", "")
    key = F.concat(prefix, "artifact", F.lit("/"), F.sha2("content", 256), extension)
    keyed_df = parts_df.select(
        "address", "artifact", "part", key.alias("object_key"), "content"
    )
    uploads_df = materialize(objects.deliver(keyed_df, destination, replace=False))

    file_lists_df = uploads_df.groupBy("address").agg(collect_file_lists(EXTENSIONS))
    release_hash = F.left(F.sha2(F.to_json("artifacts"), 256), F.lit(16)).alias(
        "release"
    )
    manifest = F.struct(
        release_hash,
        *(F.lit(manifest_fields[name]).alias(name) for name in manifest_fields),
        "artifacts"
    )
    manifests_df = file_lists_df.select(
        "address",
        F.col("address").alias("object_key"),
        F.to_json(manifest).alias("content"),
    )
    sent_bytes = F.sum(
        F.when(F.col("state") != "present", F.col("size_bytes")).otherwise(0)
    )
    return DeliveryResult(
        materialize(
            objects.deliver(manifests_df, destination).select("address", "stored_key")
        ),
        uploads_df.groupBy("address", "artifact").agg(sent_bytes.alias("sent_bytes")),
    )


def collect_file_lists(artifacts: Iterable[str]) -> Column:
    """Aggregate upload results into a manifest's `artifacts` struct, with files sorted by `part`."""

    def collect_files(artifact: str) -> Column:
        file_info = F.struct(
            F.col("stored_key").alias("key"), "size_bytes", "sha256"
        ).alias("file")
        artifact_file = F.when(
            F.col("artifact") == artifact, F.struct("part", file_info)
        )
        return F.sort_array(F.collect_list(artifact_file))["file"].alias(artifact)

    return F.struct(*map(collect_files, artifacts)).alias("artifacts")


def summarize_listed_files(addresses_df: DataFrame, destination: str) -> DataFrame:
    """Return the current `records`, `filled_cells` and `total_bytes` per `address` and `artifact`.

    Like any consumer, this reads only the manifest and the files it lists.
    """
    artifact_files = F.from_json(F.col("content").cast("string"), _LISTING_SCHEMA)[
        "artifacts"
    ]
    file_lists_df = objects.fetch_objects(addresses_df, destination).select(
        "address", F.explode(artifact_files).alias("artifact", "files")
    )
    keys_df = file_lists_df.select(
        "address", "artifact", F.explode("files.key").alias("stored_key")
    )
    text = F.col("content").cast("string")
    filled_counts = F.when(
        F.col("artifact") == "data_csv", csv_files.filled_per_record(text)
    )
    filled_counts = filled_counts.otherwise(json_files.filled_per_record(text))
    parts_df = objects.fetch_objects(keys_df, destination).withColumn(
        "filled", evaluate_once(filled_counts)
    )
    return materialize(
        parts_df.groupBy("address", "artifact").agg(
            F.sum(F.size("filled")).alias("records"),
            F.sum(F.aggregate("filled", F.lit(0), lambda acc, x: acc + x)).alias(
                "filled_cells"
            ),
            F.sum(F.length("content")).alias("total_bytes"),
        )
    )
