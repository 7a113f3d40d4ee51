"""Remove repeated byte strings using a distributed merge sort of suffixes.

Each task sorts the suffixes of its texts and emits them as front-coded runs, one per bucket.
Each bucket merges its runs with a loser tree, producing its part of the suffix array and the
longest common prefix (LCP) array, from which duplicates are identified. Hashes are only used to
select and partition suffixes; equality is always checked on the bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks, suffixes
from yearweave.llm.corpus import Corpus, let, stored, text_or_empty
from yearweave.llm.sorted_runs import (
    Entry,
    common_prefix_lengths,
    decode_run,
    front_encode,
    merge_runs,
)
from yearweave.llm.spans import (
    SPANS_SCHEMA,
    count_merged_spans,
    kept_ranges,
    with_span_bounds,
)

# Approximate number of suffixes a task sorts at a time.
SORTED_AT_ONCE = 150_000

# An anchor is a hot key if it occurs at least this often in a 0.1% sample of the text. Sampling
# only affects load balancing. Any anchor cut off by `_MAX_HOT_ANCHORS` accounts for less than a
# millionth of the total.
CROWDED_PROBES = 16
PROBE_BYTES, PROBE_STRIDE = 2**8, 2**18
_MAX_HOT_ANCHORS = 2**20

# Larger corpora have more buckets and thus shorter runs. Runs below this length are not compressed.
_MIN_COMPRESSED_RUN = 8

# Integer fields per suffix: context length, tail length, LCP length, document and position.
_N_NUMBERS = 5

# Each row holds a sorted run or, if `letters` is null, duplicate spans already found map-side.
_RUNS_SCHEMA = "bucket int, numbers binary, letters binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also starts earlier in the corpus.

    Earlier means in a preceding document or earlier in the same one, so the first occurrence is
    kept. Occurrences may overlap but never cross document boundaries. Each merge processes the
    suffixes of about `bucket_bytes` of text.

    Adds `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and `kept_bytes`, and replaces
    `text` with the remaining bytes, using U+FFFD where a character was split. A null text stays
    null and has no bytes; texts shorter than `min_bytes` are never changed.
    """
    if not 1 <= min_bytes <= suffixes.MAX_WINDOW:
        raise ValueError(f"min_bytes must be between 1 and {suffixes.MAX_WINDOW}")
    spark, corpus = docs.sparkSession, Corpus(docs)
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_tasks, corpus.total_bytes() // bucket_bytes)
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(corpus.rows, min_bytes)
    )

    runs = corpus.texts.mapInArrow(
        partial(_build_sorted_runs, min_bytes, n_buckets, hot_anchors), _RUNS_SCHEMA
    )
    buckets = runs.repartitionById(n_tasks, "bucket").groupBy("bucket")
    duplicate_spans = buckets.applyInArrow(
        lambda bucket: _merge_bucket(bucket, min_bytes), SPANS_SCHEMA
    )

    rows = with_span_bounds(corpus.rows, stored(duplicate_spans))
    rows = rows.withColumn("kept", let(text_or_empty().cast("binary"), _kept_text))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return corpus.restore(
        rows,
        text=F.when(F.col("text").isNotNull(), F.make_valid_utf8("kept")),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.octet_length("kept"),
        n_spans=count_merged_spans(),
        kept_bytes=F.col("kept").cast("binary"),
    )


def _kept_text(data: Column) -> Column:
    segments = F.transform(
        kept_ranges(F.length(data)),
        lambda byte_range: F.substring(
            data, byte_range["start"] + 1, byte_range["length"]
        ).cast("string"),
    )
    return F.array_join(segments, "")


def _find_hot_anchors(rows: DataFrame, window: int) -> np.ndarray:
    """Return the shuffle keys of anchors that are too frequent to send to a single bucket."""
    offset = F.pmod(F.xxhash64("doc"), F.lit(PROBE_STRIDE)).cast("int")
    starts = F.sequence(-offset, F.octet_length("text"), F.lit(PROBE_STRIDE))
    sample_positions = rows.select("text", F.explode(starts).alias("start"))
    start = F.greatest("start", F.lit(0))
    stop = F.col("start") + PROBE_BYTES
    sample = F.substring(
        F.col("text").cast("binary"), start + 1, stop - start + window - 1
    )

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shuffle_keys, *_ in suffixes.find_anchors(
                *blocks.flatten_to_bytes(batch["probe"]), window
            ):
                yield pa.record_batch({"route": shuffle_keys})

    sampled_keys = (
        sample_positions.filter(stop > 0)
        .select(sample.alias("probe"))
        .mapInArrow(extract_keys, "route long")
    )
    hot_keys = (
        sampled_keys.groupBy("route").count().filter(F.col("count") >= CROWDED_PROBES)
    )
    return (
        hot_keys.orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["route"]
        .to_numpy()
    )


def _build_sorted_runs(
    window: int, n_buckets: int, crowded: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a partition's suffixes into runs, expanding those at hot anchors to one per window."""
    suffix_batches = (
        part for batch in batches for part in suffixes.anchored_suffixes(batch, window)
    )
    for unsorted in blocks.iter_releasing_memory(_coalesce_batches(suffix_batches)):
        sparse, duplicate_spans = _sort_and_reduce(unsorted, window, n_buckets)
        is_hot = np.isin(sparse["route"].to_numpy(), crowded.value)
        yield _encode_runs(sparse.filter(~is_hot), duplicate_spans)

        sparse = sparse.filter(is_hot)
        batch_size = max(1, SORTED_AT_ONCE // window)
        for start in range(0, len(sparse), batch_size):
            dense = suffixes.dense_suffixes(sparse.slice(start, batch_size), window)
            yield _encode_runs(*_sort_and_reduce(dense, window, n_buckets))


def _coalesce_batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, n_rows = [], 0
    for part in parts:
        pending.append(part)
        n_rows += len(part)
        if n_rows >= SORTED_AT_ONCE:
            combined = pa.concat_batches(pending)
            pending = []
            n_rows = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def _sort_and_reduce(
    unsorted: pa.RecordBatch, window: int, n_buckets: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the suffixes sorted by bucket and bytes, and the duplicate spans among them.

    Suffixes whose windows all occur earlier are dropped to keep duplicates out of the shuffle.
    """
    shuffle_keys = unsorted["route"].to_numpy().view(np.uint64)
    buckets = (
        blocks.combine_hashes(shuffle_keys, shuffle_keys) % np.uint64(n_buckets)
    ).astype(np.int64)
    ordered = unsorted.append_column("bucket", pa.array(buckets))
    ordered = ordered.sort_by([("bucket", "ascending"), ("suffix", "ascending")])
    duplicate_spans, n_duplicates = suffixes.find_repeats(
        ordered, common_prefix_lengths(ordered["suffix"]), window
    )
    n_windows = (
        blocks.lengths(ordered["context"])
        + blocks.lengths(ordered["suffix"])
        - window
        + 1
    )
    return ordered.filter(n_duplicates < n_windows), duplicate_spans


def _encode_runs(
    ordered: pa.RecordBatch, duplicate_spans: pa.RecordBatch
) -> pa.RecordBatch:
    """Encode one compressed, front-coded run per bucket, plus one row for any known duplicates."""
    buckets = ordered["bucket"].to_numpy().astype(np.int32)
    run_starts = blocks.run_starts(buckets)
    bounds = np.append(run_starts, len(buckets))
    lcp = common_prefix_lengths(ordered["suffix"])
    lcp[run_starts] = 0
    parts = ordered["context"], front_encode(ordered["suffix"], lcp)
    metadata = np.column_stack(
        [*map(blocks.lengths, parts), lcp, ordered["doc"], ordered["at"]]
    )
    joined = pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))
    data, offsets = blocks.flatten_to_bytes(joined)
    payloads = blocks.strings_from_offsets(data, offsets[bounds])
    runs = pa.record_batch(
        {
            "bucket": buckets[run_starts],
            "numbers": blocks.pack_groups(metadata.ravel(), _N_NUMBERS * bounds),
            "letters": _recode_long_runs(
                payloads, bounds, zstandard.ZstdCompressor(3).compress
            ),
        }
    )
    if not len(duplicate_spans):
        return runs
    packed = blocks.pack_integers(
        *(column.to_numpy() for column in duplicate_spans.columns)
    )
    spans_row = {
        "bucket": buckets[len(packed) % len(buckets)] if len(runs) else 0,
        "numbers": packed,
    }
    return pa.concat_batches(
        [runs, pa.RecordBatch.from_pylist([spans_row], runs.schema)]
    )


def _recode_long_runs(
    letters: pa.Array, bounds: np.ndarray, recode: Callable[[bytes], bytes]
) -> pa.Array:
    is_long = pa.array(np.diff(bounds) >= _MIN_COMPRESSED_RUN)
    recoded = [recode(run.as_py()) for run in letters.filter(is_long)]
    return pc.replace_with_mask(
        letters.cast(pa.binary()), is_long, pa.array(recoded, pa.binary())
    )


def _merge_bucket(bucket: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's sorted runs and return all its duplicate spans."""
    packed_spans = bucket["numbers"].filter(bucket["letters"].is_null()).to_pylist()
    spans = [
        blocks.merge_spans(*blocks.unpack_integers(packed, 3))
        for packed in packed_spans
    ]
    if len(packed_spans) < len(bucket):
        runs, anchors = _decode_runs(bucket.drop_null())
        order, lcp = map(np.array, merge_runs(runs))
        spans.append(suffixes.find_repeats(anchors.take(order), lcp, window)[0])
    return pa.Table.from_batches(spans).combine_chunks()


def _decode_runs(encoded: pa.Table) -> tuple[list[Iterator[Entry]], pa.RecordBatch]:
    """Return the decoded runs, and the `context`, `doc` and `at` rows that their entries index."""
    metadata, bounds = blocks.unpack_groups(encoded["numbers"].combine_chunks())
    metadata = metadata.reshape(-1, _N_NUMBERS)
    bounds = bounds // _N_NUMBERS
    decompress = zstandard.ZstdDecompressor().decompress
    data, _ = blocks.flatten_to_bytes(
        _recode_long_runs(encoded["letters"].combine_chunks(), bounds, decompress)
    )
    strings = blocks.strings_from_offsets(
        data, blocks.counts_to_offsets(metadata[:, :2].ravel())
    )
    contexts = strings[::2]
    tails = blocks.as_list(strings[1::2])
    lcp = metadata[:, 2].tolist()
    run_ranges = pairwise(bounds.tolist())
    runs = [
        decode_run(tails[start:stop], lcp[start:stop], start)
        for start, stop in run_ranges
    ]
    return runs, pa.record_batch(
        {"context": contexts, "doc": metadata[:, 3], "at": metadata[:, 4]}
    )
