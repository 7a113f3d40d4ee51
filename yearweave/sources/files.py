"""File utilities for any file system accessible to Spark."""

from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

# A single file or directory path, or a list of paths.
Paths = str | list[str]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_hadoop_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, path = _get_hadoop_fs_and_path(spark, location)
    return file_system.exists(path)


def resolve_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_hadoop_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_hadoop_fs_and_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    file_system, target_path = _get_hadoop_fs_and_path(spark, f"{directory}/{name}")
    _, temp_path = _get_hadoop_fs_and_path(spark, f"{directory}/.{name}.{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{directory}/{name} was created by another writer")


def get_executor_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that executors use to access `location`.

    On a cluster, a local path would resolve to each executor's own disk. Such paths are rejected
    unless they are under `spark.checkpoint.dir`, which is assumed to be shared storage.
    """
    uri = _get_qualified_uri(spark, location)
    if uri.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not (
            shared_dir
            and f"{uri}/".startswith(f"{_get_qualified_uri(spark, shared_dir)}/")
        ):
            raise ValueError(
                f"{location} is local to each machine; name a shared file system"
            )
    return uri


def get_executor_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `get_executor_uri` URI to a PyArrow file system and path for use on executors."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else uri)


def _get_qualified_uri(spark: SparkSession, location: str) -> str:
    file_system, path = _get_hadoop_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _get_hadoop_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
