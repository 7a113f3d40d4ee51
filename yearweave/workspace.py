"""Working tables. Stored ones lie in the shared folder named by `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory accessible to all executors.

    A checkpoint directory must be configured except in local mode, which falls back to a
    temporary directory that is removed when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="yearweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/yearweave/{prefix}-{uuid4().hex}"


def get_work_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the `name` subdirectory of `output_dir` if given, otherwise a unique shared path."""
    return f"{output_dir}/{name}" if output_dir else new_shared_folder(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a shared table that survives executor loss, and read it back.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and allows column
    pruning.
    """
    return append(df, new_shared_folder(df.sparkSession, "step"))


def append(df: DataFrame, path: str) -> DataFrame:
    """Append the DataFrame to the intermediate table at `path` and return the full table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike `materialize`, this preserves partitioning and row order."""
    spark = df.sparkSession
    root = get_shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so their Spark jobs overlap, and return results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan with a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
