"""Stream provider files into a store with exactly-once batch processing.

Corrections and old editions can arrive years late, so no watermark could safely evict a key.
Because state never expires, it is kept in Parquet tables instead of the executors' state store.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearweave.operators.balance import lookup
from yearweave.schema import TABLE_SCHEMAS
from yearweave.sources.store import Store
from yearweave.sources.tables import get_table_path
from yearweave.workspace import materialize

BatchUpdate = Callable[[Store, DataFrame], None]

# Limits how much data is reprocessed after a restart.
MAX_FILES_PER_BATCH = 10_000

_NUM_REPLAY_BATCHES = 3
_OBSERVATIONS_SCHEMA = TABLE_SCHEMAS["observations"]
_STAGED_FILES_TABLE = "staged_files"


def start_stream(
    spark: SparkSession,
    input_path: str,
    store_root: str,
    update_fn: BatchUpdate,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    trigger_interval: str | None = None,
    only: Column | None = None,
) -> StreamingQuery:
    """Start streaming the Parquet files in `input_path` into the store at `store_root`.

    The query resumes from its checkpoint and stops once all available files are processed, unless
    `trigger_interval` is set to poll for new ones. `only` is an optional filter on the input rows.
    """
    store = Store(spark, store_root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark replays its last batch after a crash, so skip batches that are already committed.
        if store.label is None or batch_id > store.label:
            update_fn(store, batch)
            store.commit(batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        spark.readStream.schema(_OBSERVATIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_path)
        .filter(F.lit(True) if only is None else only)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store_root}/progress")
        .trigger(**trigger)
        .start()
    )


def replay_observations(
    spark: SparkSession, data_dir: str, work_dir: str, update_fn: BatchUpdate
) -> Store:
    """Replay the observations table as a stream of several batches and return the store.

    Files added since the last run are processed incrementally. Rows from a modified or deleted
    file cannot be retracted, so either change starts a new pass from an empty store.
    """
    staging_store = Store(spark, f"{work_dir}/inbox")
    pass_name = _stage_new_files(
        staging_store, get_table_path(data_dir, "observations")
    )
    part_paths = staging_store.parts(pass_name)
    num_files = len(
        spark.read.schema(_OBSERVATIONS_SCHEMA).parquet(*part_paths).inputFiles()
    )
    # Split files evenly across batches, unless that would leave the last batch empty.
    batch_size = min(
        math.ceil(num_files / _NUM_REPLAY_BATCHES),
        (num_files - 1) // (_NUM_REPLAY_BATCHES - 1),
    )
    batch_size = min(max(batch_size, 1), MAX_FILES_PER_BATCH)

    # A run interrupted during staging may have left an uncommitted part, which must be skipped.
    part_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    is_committed = part_name.isin([path.rpartition("/")[2] for path in part_paths])
    stream_paths = f"{staging_store.root}/{pass_name}/*", f"{work_dir}/{pass_name}"
    start_stream(
        spark, *stream_paths, update_fn, batch_size, only=is_committed
    ).awaitTermination()
    return Store(spark, f"{work_dir}/{pass_name}")


def _stage_new_files(staging_store: Store, table_path: str) -> str:
    """Copy the table's new files to the staging store, split so every batch can use all cores.

    Returns the name of the current pass. A manifest table in the staging store tracks each staged
    file's size and modification time.
    """
    spark = staging_store.spark
    pass_number = staging_store.notes.get("pass", 0)
    source_files = spark.read.load(table_path, "binaryFile").select(
        *_file_metadata_columns()
    )
    staged_files = (
        staging_store.read(_STAGED_FILES_TABLE)
        if staging_store.parts(_STAGED_FILES_TABLE)
        else None
    )
    is_incremental = (
        staged_files is not None and staged_files.subtract(source_files).isEmpty()
    )
    if (
        is_incremental
        and (new_files := materialize(source_files.subtract(staged_files))).isEmpty()
    ):
        return f"pass-{pass_number}"

    staging_store.replace(_STAGED_FILES_TABLE, source_files)
    if not is_incremental:
        new_files = staging_store.read(_STAGED_FILES_TABLE)
        pass_number = pass_number + 1
    pass_name = f"pass-{pass_number}"
    new_rows = _read_table_files(new_files, table_path)
    target_num_files = _NUM_REPLAY_BATCHES * spark.sparkContext.defaultParallelism
    writer = new_rows.write.option(
        "maxRecordsPerFile", new_rows.count() // target_num_files + 1
    )
    staging_store.write_files(
        pass_name, writer.parquet, first_part=len(staging_store.parts(pass_name))
    )
    staging_store.notes = {"pass": pass_number}
    staging_store.commit()
    return pass_name


def _read_table_files(files_df: DataFrame, table_path: str) -> DataFrame:
    """Read the given files of a table. The scan prunes files older than the oldest one listed."""
    min_modified = files_df.agg(F.min("modified")).first()[0]
    table_df = files_df.sparkSession.read.schema(_OBSERVATIONS_SCHEMA).parquet(
        table_path
    )
    recent_df = table_df.select("*", *_file_metadata_columns()).filter(
        F.col("modified") >= F.lit(min_modified)
    )
    return lookup(recent_df, files_df.select("file"), ["file"], "left_semi").select(
        table_df.columns
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    ]
