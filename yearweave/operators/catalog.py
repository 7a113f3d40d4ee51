"""Resolve which stored version of a dataset to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.operators.balance import top_n_per_key

ENTRY_KEY_COLUMNS = ("channel", "namespace", "dataset")


def resolve_latest(catalog: DataFrame) -> DataFrame:
    """Return each dataset's local `latest` entry, falling back to its highest remote version.

    Versions are compared lexicographically, and ties are broken by the smallest path.
    """
    is_local = (F.col("tier") == "local") & (F.col("version") == "latest")
    is_remote = F.col("tier") == "remote"
    sort_order = (is_remote, F.desc("version"), "path")
    latest_df = top_n_per_key(
        catalog.filter(is_local | is_remote), ENTRY_KEY_COLUMNS, sort_order
    )
    return latest_df.select(*ENTRY_KEY_COLUMNS, "tier", "version", "path")


def select_entries(
    catalog: DataFrame, channel: str | None, namespace: str | None, dataset: str | None
) -> DataFrame:
    """Filter entries by exact channel, namespace and dataset. None matches any value."""
    for name, value in zip(
        ENTRY_KEY_COLUMNS, (channel, namespace, dataset), strict=True
    ):
        if value is not None:
            catalog = catalog.filter(F.col(name) == value)
    return catalog


def get_latest_path(
    catalog: DataFrame, channel: str, namespace: str, dataset: str
) -> str | None:
    """Return the path of a dataset's resolved version, or None if the catalog has none."""
    entry = resolve_latest(select_entries(catalog, channel, namespace, dataset)).first()
    return entry.path if entry else None


def get_latest_releases(archive: DataFrame) -> DataFrame:
    """Return each dataset's highest-version release, without aggregating the file contents."""
    latest_release_id = F.max(F.struct("version", "release_id"))["release_id"].alias(
        "release_id"
    )
    return archive.join(
        archive.groupBy("dataset").agg(latest_release_id), "release_id", "left_semi"
    )
