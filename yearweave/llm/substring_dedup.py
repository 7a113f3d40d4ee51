"""Remove long repeated word sequences, using recompression to find candidates.

1. Recompression assigns each word window a high-level symbol; equal windows get equal symbols.
   Adjacent windows share a symbol, which reduces the corpus to one row per span of windows.
2. A global count by symbol keeps only the spans whose symbol occurs more than once.
3. These candidate spans are shuffled by symbol and compared word for word, so hash collisions
   cannot affect the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import evaluate_once
from yearweave.llm import blocks
from yearweave.llm.corpus import Corpus, stored, text_or_empty, split_on_whitespace
from yearweave.llm.recompression import window_symbols
from yearweave.llm.spans import kept_elements, with_span_bounds
from yearweave.operators.balance import lookup

BLOCK_BYTES = 2**20

# Symbols above this count are hot keys. To avoid skew, their spans are compared per window across
# many tasks instead of in a single task.
MAX_SYMBOL_GROUP = 2_000

_SPAN_SYMBOLS_SCHEMA = "symbol long, occurrences int, doc long, start int, stop int"

# A candidate span, with `route` as its shuffle key. Null `words` marks a confirmed duplicate.
_CANDIDATES_SCHEMA = (
    "route long, doc long, start int, stop int, words binary, crowded boolean"
)


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including the first and those within a single document. Words are
    compared without normalization, ignoring the whitespace between them.

    Adds `n_words` and `n_removed`, and replaces `text` with the remaining words joined by single
    spaces. A null text stays null and has no words; a text shorter than `window` keeps all words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs)
    span_symbols = stored(
        corpus.texts.mapInArrow(
            partial(_compute_span_symbols, window), _SPAN_SYMBOLS_SCHEMA
        )
    )
    repeated_symbols = (
        span_symbols.groupBy("symbol")
        .agg(F.sum("occurrences").alias("n"))
        .where("n > 1")
    )
    span_struct = F.struct(
        "symbol", "start", "stop", (F.col("n") > MAX_SYMBOL_GROUP).alias("crowded")
    )
    spans_by_doc = lookup(
        span_symbols, stored(repeated_symbols), ["symbol"], "inner", counts="n"
    ).groupBy("doc")
    spans_by_doc = stored(
        spans_by_doc.agg(F.collect_list(span_struct).alias("suspects"))
    )

    candidates = corpus.texts.join(spans_by_doc, "doc").mapInArrow(
        _attach_candidate_words, _CANDIDATES_SCHEMA
    )
    for _ in ("by symbol", "by window"):
        partitioned = candidates.repartition("route").sortWithinPartitions("route")
        candidates = partitioned.mapInArrow(
            partial(_verify, window), _CANDIDATES_SCHEMA
        )
    duplicate_spans = stored(candidates.select("doc", "start", "stop"))

    rows = with_span_bounds(corpus.rows, duplicate_spans)
    rows = rows.withColumn("words", evaluate_once(split_on_whitespace(text_or_empty())))
    rows = rows.withColumn("kept", kept_elements(F.col("words")))
    return corpus.restore(
        rows,
        text=F.when(F.col("text").isNotNull(), F.array_join("kept", " ")),
        n_words=F.size("words").cast("long"),
        n_removed=(F.size("words") - F.size("kept")).cast("long"),
    )


def _compute_span_symbols(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same symbol.

    In periodic text, a single run can contain many occurrences of its symbol.
    """
    for block in blocks.iter_text_blocks(batches, BLOCK_BYTES):
        words = blocks.split_words(block["text"])
        starts = _window_starts(words, window)
        if not len(starts):
            continue
        symbols, occurrences = window_symbols(words.hashes()[words.codes], window)
        text_starts = blocks.run_starts(
            blocks.positions_to_text_indexes(words.bounds, starts)
        )
        run_starts = np.union1d(blocks.run_starts(symbols[starts]), text_starts)
        first_word = starts[run_starts]
        n_windows = np.diff(run_starts, append=len(starts))
        cumulative_counts = np.searchsorted(
            blocks.run_starts(occurrences[starts]), run_starts + n_windows
        )
        text_indexes = blocks.positions_to_text_indexes(words.bounds, first_word)
        start = first_word - words.bounds[text_indexes]
        yield pa.record_batch(
            {
                "symbol": symbols[first_word].view(np.int64),
                "occurrences": np.diff(cumulative_counts, prepend=0).astype(np.int32),
                "doc": block["doc"].take(text_indexes),
                "start": start.astype(np.int32),
                "stop": (start + n_windows + window - 1).astype(np.int32),
            }
        )


def _attach_candidate_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Attach the words to each candidate span. Spans with hot symbols are keyed by content hash."""
    for block in blocks.iter_text_blocks(batches, 4 * BLOCK_BYTES):
        words = blocks.split_words(block["text"])
        text_indexes = pc.list_parent_indices(block["suspects"]).to_numpy()
        fields = block["suspects"].flatten().flatten()
        shuffle_keys, start, stop, is_hot = (np.array(field) for field in fields)
        phrases = words.phrases(
            words.bounds[text_indexes] + start, words.bounds[text_indexes] + stop
        )
        shuffle_keys[is_hot] = blocks.hash_strings(phrases.filter(is_hot)).view(
            np.int64
        )
        docs = block["doc"].take(text_indexes)
        yield from _deduplicate_candidates(
            _candidate_batch(shuffle_keys, docs, start, stop, phrases, is_hot)
        )


def _verify(window: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify candidates sorted by `route`, carrying the last group over to the next batch."""
    pending = []
    for batch in batches:
        is_unverified = pc.is_valid(batch["words"])
        yield batch.filter(pc.invert(is_unverified))
        confirmed, distinct = _deduplicate_candidates(
            pa.concat_batches([*pending, batch.filter(is_unverified)])
        )
        yield confirmed
        last_group_start = blocks.run_starts(distinct["route"].to_numpy()).max(
            initial=0
        )
        yield from _find_duplicate_windows(distinct.slice(0, last_group_start), window)
        pending = [distinct.slice(last_group_start)]
    for candidates in pending:
        yield from _find_duplicate_windows(candidates, window)


def _deduplicate_candidates(
    candidates: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans that are exact duplicates, and the candidates deduplicated by `words`."""
    codes = candidates["words"].dictionary_encode().indices.to_numpy()
    duplicates = candidates.select(["doc", "start", "stop"]).filter(
        np.bincount(codes)[codes] > 1
    )
    confirmed = _confirmed_duplicate_batch(
        *(column.to_numpy() for column in duplicates.columns)
    )
    return confirmed, candidates.filter(~pd.Index(codes).duplicated())


def _find_duplicate_windows(
    candidates: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate windows, then one new candidate per distinct window of a hot symbol."""
    if not len(candidates):
        return
    words = blocks.split_words(candidates["words"])
    starts = _window_starts(words, window)
    candidate_indexes = blocks.positions_to_text_indexes(words.bounds, starts)
    docs = candidates["doc"].to_numpy()[candidate_indexes]
    positions = (
        candidates["start"].to_numpy()[candidate_indexes]
        + starts
        - words.bounds[candidate_indexes]
    )
    class_ids = _window_classes(words.codes, window)[starts]
    is_duplicate = np.bincount(class_ids)[class_ids] > 1
    yield _confirmed_duplicate_batch(
        docs[is_duplicate], positions[is_duplicate], positions[is_duplicate] + window
    )

    hot_windows = np.flatnonzero(np.array(candidates["crowded"])[candidate_indexes])
    distinct = hot_windows[~pd.Index(class_ids[hot_windows]).duplicated()]
    if len(distinct):
        phrases = words.phrases(starts[distinct], starts[distinct] + window)
        shuffle_keys = blocks.hash_strings(phrases).view(np.int64)
        yield _candidate_batch(
            shuffle_keys,
            docs[distinct],
            positions[distinct],
            positions[distinct] + window,
            phrases,
        )


def _window_starts(words: blocks.Words, window: int) -> np.ndarray:
    return blocks.concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )


def _window_classes(codes: np.ndarray, window: int) -> np.ndarray:
    """Assign class ids by prefix doubling. Two windows share an id only if their codes are equal."""
    class_ids = codes.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        class_ids = pd.factorize(
            class_ids[:-step] * (len(codes) | 1) + class_ids[step:]
        )[0]
        prefix_length += step
    return class_ids


def _confirmed_duplicate_batch(
    docs: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    spans = blocks.merge_spans(docs, starts, stops)
    return _candidate_batch(spans["doc"], *spans.columns, pa.nulls(len(spans)))


def _candidate_batch(
    route, doc, start, stop, words: pa.Array, crowded=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "route": route,
            "doc": doc,
            "start": np.asarray(start, np.int32),
            "stop": np.asarray(stop, np.int32),
            "words": words.cast(pa.binary()),
            "crowded": np.zeros(len(words), bool) if crowded is None else crowded,
        }
    )
