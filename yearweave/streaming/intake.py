"""Daily ingestion metrics per provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import present
from yearweave.operators.balance import reduce_by_key
from yearweave.sources.store import Store, UpsertTable
from yearweave.streaming.days import get_sent_days, sent_day, sent_month
from yearweave.workspace import materialize

DAILY_INTAKE = "daily_intake"

# Each ID is inserted only once, so merging parts needs no deduplication.
ARRIVALS = UpsertTable("arrivals", lambda df: df, bucket=sent_month)

_DAILY_KEYS = ("provider", "sent_day")


def update_daily_intake(store: Store, batch: DataFrame) -> None:
    """Add a batch to the daily counts. Each ID counts once, however late its duplicates arrive."""
    arrivals = materialize(_summarize_arrivals(store, batch))
    is_new = F.col("seen_before").isNull()
    ARRIVALS.upsert(store, arrivals.filter(is_new).select("obs_id", "sent_day"))
    counts = arrivals.select(
        *_DAILY_KEYS,
        F.col("copies").alias("row_count"),
        is_new.cast("bigint").alias("id_count"),
        (is_new & F.col("is_missing")).cast("bigint").alias("missing_count"),
        F.col("version").alias("newest_version"),
    )
    if store.parts(DAILY_INTAKE):
        counts = counts.unionByName(store.read(DAILY_INTAKE))
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", "id_count", "missing_count")
    ]
    # max() on strings forces a sort aggregate, so first sum per version with a hash aggregate.
    version_counts = counts.groupBy(*_DAILY_KEYS, "newest_version").agg(*sum_exprs)
    max_version = F.max("newest_version").alias("newest_version")
    store.replace(
        DAILY_INTAKE, version_counts.groupBy(*_DAILY_KEYS).agg(*sum_exprs, max_version)
    )


def _summarize_arrivals(store: Store, batch: DataFrame) -> DataFrame:
    """Return one row per ID in the batch, with its row count (`copies`) and `seen_before` flag."""
    is_missing = present("value").isNull().alias("is_missing")
    observations = batch.select("obs_id", "provider", "version", sent_day(), is_missing)

    def count_and_flag_duplicates(df: DataFrame) -> DataFrame:
        id_counts = df.groupBy(*observations.columns).agg(F.count("*").alias("copies"))
        if not store.parts(ARRIVALS.name):
            return id_counts.withColumn("seen_before", F.lit(None).cast("boolean"))
        seen_ids = ARRIVALS.read(store, get_sent_days(batch))
        return id_counts.join(
            seen_ids.select("obs_id", F.lit(True).alias("seen_before")),
            "obs_id",
            "left",
        )

    return reduce_by_key(observations, ["obs_id"], count_and_flag_duplicates)
