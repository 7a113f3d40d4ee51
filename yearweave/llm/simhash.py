"""Group near-duplicate documents by SimHash fingerprints (Charikar, STOC 2002).

Texts are read once and never shuffled for the search. Fingerprints are deduplicated first, so the
pivot tables process each one only once, regardless of how many copies of a text exist.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.components import connected_components
from yearweave.llm.corpus import Corpus, join_by_doc, stored
from yearweave.llm.pivot_tables import link_close_fingerprints
from yearweave.operators.balance import lookup

BLOCK_BYTES = 2**20

_SHINGLE_BATCH_SIZE = 2**16


def find_simhash_duplicates(
    docs: DataFrame, max_bits: int = 2, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_bits` bits.

    Text is ASCII-lowercased and split on whitespace. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of the text's shingles, including repeated shingles. The search is
    exact: no pair within the distance is missed.

    Adds `fingerprint` (16 hex digits), `component_id` (the smallest `doc_id` in the component) and
    `is_duplicate` (true for all but the component's first document, including duplicate rows). A
    text with fewer than `shingle_words` words is a single shingle. Null, empty and blank texts have
    fingerprint zero, which is matched like any other fingerprint.
    """
    corpus = Corpus(docs)
    hash_texts = partial(_compute_fingerprints, shingle_words, seed)
    fingerprints = stored(
        corpus.texts.mapInArrow(hash_texts, "doc long, fingerprint long")
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc").alias("doc"), F.count("*").alias("n")
    )
    distinct = stored(distinct)

    roots = connected_components(link_close_fingerprints(distinct, max_bits))
    matches = distinct.join(roots, "doc", "left").filter("n > 1 OR parent IS NOT NULL")
    matches = matches.select(
        "fingerprint", "n", F.coalesce("parent", "doc").alias("root")
    )
    labelled = lookup(
        fingerprints,
        stored(corpus.with_id(matches, "root")),
        ["fingerprint"],
        counts="n",
    )
    is_duplicate = F.coalesce("root", "doc") != F.col("doc")
    return corpus.restore(
        join_by_doc(corpus.rows, labelled),
        fingerprint=F.lpad(F.lower(F.hex("fingerprint")), 16, "0"),
        component_id=F.when(is_duplicate, F.col("root_id")).otherwise(
            F.col("rest.doc_id")
        ),
        is_duplicate=is_duplicate,
    )


def _compute_fingerprints(
    width: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_text_blocks(batches, BLOCK_BYTES):
        hashes, counts = _shingle_hashes(block["text"], width, seed)
        non_empty = counts > 0
        starts = blocks.counts_to_offsets(counts)[:-1][non_empty]
        fingerprints = np.zeros(len(counts), np.int64)
        for bit in range(64):
            bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
            fingerprints[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
                np.int64
            ) << bit
        yield pa.record_batch({"doc": block["doc"], "fingerprint": fingerprints})


def _shingle_hashes(
    texts: pa.Array, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count of each text."""
    words = blocks.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, width)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = blocks.concat_ranges(words.bounds[:-1], counts)

    joined_words, offsets = words.spaced()
    data = joined_words.tobytes()
    starts = offsets[first_words]
    stops = offsets[first_words + np.repeat(widths, counts)] - 1
    hashes = np.empty(len(first_words), np.uint64)
    for batch_start in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
    return hashes.view(np.int64), counts
