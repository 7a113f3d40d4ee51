"""Read and write objects under exact keys, which Spark's built-in writers do not support."""

import errno
import hashlib
import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearweave.sources.files import get_executor_file_system, get_executor_uri

_RECEIPT_FIELDS = {
    "state": "string",
    "stored_key": "string",
    "size_bytes": "long",
    "sha256": "string",
}

# A task flushes its read buffer once it reaches this size.
CHUNK_BYTES = 2**20

# Errors a file system raises for a key that is too long or conflicts with an existing path.
_INVALID_KEY_ERRNOS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)


def deliver(objects: DataFrame, destination: str, replace: bool = True) -> DataFrame:
    """Write each row's `content` to its `object_key` directly from the executors.

    The result replaces `content` with `state`, `stored_key`, and the `size_bytes` and `sha256` of
    the object as read back. The state is `delivered`, or `diverted` if a fallback key was used
    because the key is invalid for the destination or would escape it. Rows with null content are
    dropped unless an object already exists at the key; it is reported as `stale` and never deleted.

    Writes happen lazily, when the result is evaluated. Each object is replaced atomically, so task
    retries are safe. For content-addressed keys, set `replace=False`: an existing object of the
    expected size is then neither written nor read, and its state is `present`.
    """
    schema = _build_receipt_schema(objects.drop("content"))
    upload_fn = partial(
        _upload_batches, get_executor_uri(objects.sparkSession, destination), replace
    )
    return objects.withColumn("content", F.col("content").cast("binary")).mapInPandas(
        upload_fn, schema
    )


def copy(objects: DataFrame, destination: str) -> DataFrame:
    """Like `deliver`, but copy the file given by `folder` (an executor URI) and `file_name`.

    Files are copied and read back in chunks, so task memory does not depend on file size.
    """
    schema = _build_receipt_schema(objects.drop("folder", "file_name"))
    copy_fn = partial(
        _copy_batches, get_executor_uri(objects.sparkSession, destination)
    )
    return objects.mapInPandas(copy_fn, schema)


def fetch_objects(keys: DataFrame, destination: str) -> DataFrame:
    """Add the `content` of the object at each row's `stored_key`, spreading reads across tasks."""
    return _fetch_objects(keys, destination, lambda file_system, root, key: [key])


def fetch_folders(folders: DataFrame, destination: str) -> DataFrame:
    """Expand each row's `folder` into the `stored_key` and `content` of every object under it.

    Listing runs on the executors, so the driver holds no per-object state. Skips hidden files.
    """
    return _fetch_objects(
        folders.withColumnRenamed("folder", "stored_key"), destination, _list_keys
    )


def _build_receipt_schema(rows: DataFrame) -> StructType:
    schema = StructType(list(rows.schema))
    for name, data_type in _RECEIPT_FIELDS.items():
        schema.add(name, data_type)
    return schema


def _fetch_objects(
    keys: DataFrame, destination: str, expand: Callable[..., list[str]]
) -> DataFrame:
    spark = keys.sparkSession
    repartitioned_df = keys.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "stored_key"
    )
    schema = StructType(list(keys.schema)).add("content", "binary")
    return repartitioned_df.mapInArrow(
        partial(_fetch_batches, get_executor_uri(spark, destination), expand), schema
    )


def _fetch_batches(
    uri: str, expand: Callable[..., list[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = get_executor_file_system(uri)
    for batch in batches:
        buffer, buffer_bytes = [], 0
        for index, requested_key in enumerate(batch["stored_key"].tolist()):
            for key in expand(file_system, root, requested_key):
                content = _read_bytes(file_system, f"{root}/{key}")
                buffer.append((index, key, content))
                if (buffer_bytes := buffer_bytes + len(content)) >= CHUNK_BYTES:
                    yield _append_content_column(batch, buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield _append_content_column(batch, buffer)


def _append_content_column(
    batch: pa.RecordBatch, fetched_objects: list[tuple]
) -> pa.RecordBatch:
    indexes, keys, contents = zip(*fetched_objects, strict=True)
    key_index = batch.schema.get_field_index("stored_key")
    rows = batch.take(list(indexes)).set_column(
        key_index, "stored_key", pa.array(keys, batch[key_index].type)
    )
    return rows.append_column("content", pa.array(contents, pa.binary()))


def _list_keys(file_system: fs.FileSystem, root: str, folder: str) -> list[str]:
    path = f"{root}/{folder}"
    file_infos = file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    visible_files = (
        info for info in file_infos if info.is_file and info.base_name[0] not in "._"
    )
    return [folder + info.path.removeprefix(path) for info in visible_files]


def _upload_batches(
    uri: str, replace: bool, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    store_fn = partial(
        _store if replace else _store_if_absent, *get_executor_file_system(uri)
    )
    for batch in batches:
        receipts = list(map(store_fn, batch["object_key"], batch.pop("content")))
        yield batch.join(
            pd.DataFrame(receipts, batch.index, list(_RECEIPT_FIELDS))
        ).dropna(subset="state")


def _copy_batches(uri: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    file_system, root = get_executor_file_system(uri)

    def copy_file(key: str, folder: str, file_name: str) -> tuple:
        source_fs, path = get_executor_file_system(folder)
        stored_key = _put_object(
            file_system, root, key, _read_chunks(source_fs, f"{path}/{file_name}")
        )
        state = "delivered" if stored_key == key else "diverted"
        return (
            state,
            stored_key,
            *_compute_size_and_digest(file_system, f"{root}/{stored_key}"),
        )

    for batch in batches:
        sources = batch.pop("folder"), batch.pop("file_name")
        receipts = list(map(copy_file, batch["object_key"], *sources))
        yield batch.join(pd.DataFrame(receipts, batch.index, list(_RECEIPT_FIELDS)))


def _store(
    file_system: fs.FileSystem, root: str, key: str, content: bytes | None
) -> tuple:
    if content is not None:
        stored_key = _put_object(file_system, root, key, [content])
        state = "delivered" if stored_key == key else "diverted"
    elif _get_object_size(file_system, root, key) is not None:
        state, stored_key = "stale", key
    else:
        return None, None, 0, None
    return (
        state,
        stored_key,
        *_compute_size_and_digest(file_system, f"{root}/{stored_key}"),
    )


def _store_if_absent(
    file_system: fs.FileSystem, root: str, key: str, content: bytes
) -> tuple:
    for stored_key in (key, _get_fallback_key(key)):
        if _get_object_size(file_system, root, stored_key) == len(content):
            return (
                "present",
                stored_key,
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
    return _store(file_system, root, key, content)


def _read_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _read_chunks(file_system: fs.FileSystem, path: str) -> Iterator[bytes]:
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _compute_size_and_digest(file_system: fs.FileSystem, path: str) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for chunk in _read_chunks(file_system, path):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _get_fallback_key(key: str) -> str:
    return f"diverted/{hashlib.sha256(key.encode()).hexdigest()}"


def _put_object(
    file_system: fs.FileSystem, root: str, key: str, chunks: Iterable[bytes]
) -> str:
    # Write to a staging directory so that a failed task leaves no partial files under public keys.
    temp_path = f"{root}/_drafts/{uuid4().hex}"
    with _open_output_stream(file_system, temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    if not (_is_safe_key(key) and _try_move(file_system, temp_path, f"{root}/{key}")):
        key = _get_fallback_key(key)
        file_system.create_dir(f"{root}/diverted")
        file_system.move(temp_path, f"{root}/{key}")
    return key


def _open_output_stream(file_system: fs.FileSystem, path: str) -> pa.NativeFile:
    """Open a new file, creating its directory only if missing to avoid contention between tasks."""
    try:
        return file_system.open_output_stream(path, compression=None)
    except FileNotFoundError:
        file_system.create_dir(posixpath.dirname(path))
        return file_system.open_output_stream(path, compression=None)


def _try_move(file_system: fs.FileSystem, temp_path: str, path: str) -> bool:
    try:
        file_system.create_dir(posixpath.dirname(path))
        file_system.move(temp_path, path)
    except OSError as error:
        if error.errno not in _INVALID_KEY_ERRNOS:
            raise
        return False
    return True


def _get_object_size(file_system: fs.FileSystem, root: str, key: str) -> int | None:
    try:
        return (
            file_system.get_file_info(f"{root}/{key}").size
            if _is_safe_key(key)
            else None
        )
    except OSError as error:
        if error.errno not in _INVALID_KEY_ERRNOS:
            raise
        return None


def _is_safe_key(key: str) -> bool:
    return "\0" not in key and {"", ".", ".."}.isdisjoint(key.split("/"))
