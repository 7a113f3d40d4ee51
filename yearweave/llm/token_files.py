"""Write token ids as Arrow IPC files of fixed-length sequences, and read them back.

Each file contains complete documents, concatenated and packed into one row per sequence:

    input_ids        fixed-size list of uint16, or of uint32 for a large vocabulary
    attention_mask   fixed-size list of bool; false only for the padding at the end of the file
    document_mask    fixed-size list of bool; true at each document's first token
    doc_ids          the ids of the documents that start in the sequence

All batches but the last have the same number of rows, so the file footer allows random access to
any sequence, and reads from a memory-mapped file are zero-copy. The Parquet table `manifest` lists
the files in order.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearweave.llm import blocks
from yearweave.llm.corpus import sort_documents, stored, text_or_empty
from yearweave.llm.text_encoder import TextEncoder, drops_whitespace
from yearweave.operators.ordering import with_running_sum
from yearweave.sources.files import (
    list_names,
    get_executor_file_system,
    get_executor_uri,
)

SEQUENCES_PER_BATCH = 256

# Large tasks improve the hit rate of the per-task word cache.
_TASK_BYTES = 256 * 2**20
_CHUNK_BYTES = 2 * 2**20


class _FileLayout(NamedTuple):
    uri: str
    end_id: int
    sequence_length: int
    file_tokens: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 2**22,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize the documents in order, append `end_id` to each, and write them to a new folder.

    Returns the manifest, with `n_docs`, `n_tokens` and `start` (the global token offset) for each
    `file`. Each file holds about `file_tokens` tokens. With `by_word`, each task encodes a distinct
    word only once. This is many times faster, but requires a tokenizer that splits on whitespace
    and discards it.

    A null or empty text is encoded as just `end_id`. Duplicate rows are all written, a null
    `doc_id` stays null, and other columns are dropped. Empty input produces an empty manifest. A
    retried task overwrites its own files, replacing each one in full.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not drops_whitespace(tokenizer):
        raise ValueError(
            "by_word needs a tokenizer that splits at white space and drops it"
        )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    parallelism = spark.sparkContext.defaultParallelism
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 1
    n_tasks = parallelism * math.ceil(total_bytes / (parallelism * _TASK_BYTES))
    sorted_docs = sort_documents(texts, "doc_id", n_tasks)

    layout = _FileLayout(
        get_executor_uri(spark, folder), end_id, sequence_length, file_tokens
    )
    write_partition = partial(
        _write_files, spark.sparkContext.broadcast(tokenizer), by_word, layout
    )
    file_stats = stored(
        sorted_docs.mapInArrow(
            write_partition, "file string, n_docs long, n_tokens long"
        )
    )
    file_stats = with_running_sum(file_stats, "start", F.col("n_tokens"), ["file"])
    manifest = file_stats.withColumn("start", F.col("start") - F.col("n_tokens"))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `ids` as little-endian uint32."""
    uri = get_executor_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            documents = TokenFile(f"{uri}/{entry['file']}").documents(entry["start"])
            yield from documents.to_batches(max_chunksize=1024)

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file, for use in a training loop."""

    def __init__(self, uri: str):
        file_system, path = get_executor_file_system(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._n_sequences = int(self._reader.schema.metadata[b"sequences"])
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence as views into the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.column_names}

    def documents(self, start: int = 0) -> pa.Table:
        """Return this file's rows for `read_documents`. `start` is its global token offset."""
        table = self._reader.read_all()
        ids, attention_mask, document_mask, doc_ids = (
            column.combine_chunks().flatten() for column in table.columns
        )
        bounds = np.append(
            np.flatnonzero(document_mask.to_numpy(zero_copy_only=False)),
            attention_mask.true_count,
        )
        packed_ids = blocks.strings_from_offsets(
            ids.to_numpy().astype("<u4"), 4 * bounds
        ).cast(pa.binary())
        columns = [doc_ids, start + bounds[:-1], np.diff(bounds), packed_ids]
        return pa.table(columns, ["doc_id", "start", "n_tokens", "ids"])


def _write_files(
    tokenizer: Broadcast,
    by_word: bool,
    layout: _FileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer.value, layout.end_id, by_word)
    encoded_chunks = (
        (block["doc_id"].to_pylist(), *encoder.encode(block["text"]))
        for block in blocks.iter_text_blocks(
            batches, min(_CHUNK_BYTES, layout.file_tokens)
        )
    )
    for file_index, chunks in enumerate(
        _split_into_files(encoded_chunks, layout.file_tokens)
    ):
        file_name = f"part-{TaskContext.get().partitionId():07d}-{file_index:07d}.arrow"
        doc_ids = pa.array(
            (doc_id for chunk in chunks for doc_id in chunk[0]), pa.int64()
        )
        ids, counts = (
            np.concatenate([chunk[field] for chunk in chunks]) for field in (1, 2)
        )
        _write_file(
            f"{layout.uri}/{file_name}", _pack_sequences(doc_ids, ids, counts, layout)
        )
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [len(counts)], "n_tokens": [len(ids)]}
        )


def _split_into_files(
    encoded_chunks: Iterable[tuple], file_tokens: int
) -> Iterator[list[tuple]]:
    chunks, n_tokens = [], 0
    for chunk in encoded_chunks:
        chunks.append(chunk)
        n_tokens += len(chunk[1])
        if n_tokens >= file_tokens:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _pack_sequences(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, layout: _FileLayout
) -> pa.Table:
    length = layout.sequence_length
    padded_ids = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    attention_mask, document_mask = np.zeros((2, len(padded_ids)), bool)
    doc_starts = blocks.counts_to_offsets(counts)[:-1]
    attention_mask[: len(ids)] = document_mask[doc_starts] = True
    flat_columns = {
        "input_ids": padded_ids,
        "attention_mask": attention_mask,
        "document_mask": document_mask,
    }
    columns = {
        n: pa.FixedSizeListArray.from_arrays(pa.array(v), length)
        for n, v in flat_columns.items()
    }
    doc_id_offsets = np.searchsorted(
        doc_starts, np.arange(0, len(padded_ids) + 1, length)
    ).astype(np.int32)
    return pa.table(
        columns | {"doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids)}
    )


def _write_file(uri: str, sequences: pa.Table) -> None:
    file_system, path = get_executor_file_system(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    file_system.create_dir(folder)
    metadata = {
        "sequences": str(len(sequences)),
        "sequences_per_batch": str(SEQUENCES_PER_BATCH),
    }
    schema = sequences.schema.with_metadata(metadata)
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, schema
    ) as writer:
        writer.write_table(sequences, max_chunksize=SEQUENCES_PER_BATCH)
    file_system.move(temp_path, path)
