"""Tests for byte-level deduplication and the underlying merge of sorted runs."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    random_text,
    sample_texts,
)
from tests.support import sample_dir
from yearweave.llm import jobs, suffix_dedup, suffixes
from yearweave.llm.sorted_runs import (
    common_prefix_lengths,
    decode_run,
    front_encode,
    merge_runs,
)
from yearweave.llm.suffix_dedup import remove_repeated_bytes

RESULT_COLUMNS = ("n_bytes", "n_removed", "n_spans", "kept_bytes")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), min_size=1
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_lengths(runs):
    strings, decoded_runs = [], []
    for run in runs:
        lcp_lengths = common_prefix_lengths(pa.array(run, pa.binary()))
        tails = front_encode(pa.array(run, pa.binary()), lcp_lengths).to_pylist()
        decoded_runs.append(decode_run(tails, lcp_lengths.tolist(), len(strings)))
        strings += run
    order, lcp_lengths = merge_runs(decoded_runs)
    merged = [strings[row] for row in order]
    assert merged == sorted(strings) and len(set(order)) == len(strings)
    assert lcp_lengths == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_merge_does_not_rescan_known_common_prefix():
    class ReadCountingBytes(bytes):
        prefix_reads = 0

        def __getitem__(self, index):
            ReadCountingBytes.prefix_reads += 0 < index < 90
            return super().__getitem__(index)

    def make_run(row_ids):
        strings = [b"x" * 90 + b"%04d" % row_id for row_id in row_ids]
        return zip(
            map(ReadCountingBytes, strings),
            common_prefix_lengths(pa.array(strings)).tolist(),
            row_ids,
        )

    order, _ = merge_runs([make_run(range(start, 2000, 4)) for start in range(4)])
    assert order == list(range(2000))
    assert (
        ReadCountingBytes.prefix_reads == 3 * 2 * 89
    ), "only the three opening matches read the prefix"


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    texts = [
        "abcdefgh",
        "--abcd--efgh--",
        "cde",
        "fgh",
        "zzzzzz",
        "aé-abcdefgh",
        "©-ab",
    ]
    deduped_df = remove_repeated_bytes(documents(spark, texts), min_bytes=4)
    assert collect_by_doc_id(deduped_df, "text", "n_removed", "n_spans") == [
        ("abcdefgh", 0, 0),
        ("------", 8, 2),
        ("cde", 0, 0),
        ("fgh", 0, 0),
        ("z", 5, 1),
        ("aé", 9, 1),
        ("�", 4, 1),
    ]


@pytest.mark.parametrize("width, probes", [(1, 10**9), (12, 3), (100, 10**9), (100, 2)])
def test_edge_cases_match_brute_force_across_runs_with_and_without_anchor_skew(
    spark, as_if_large, monkeypatch, width, probes
):
    monkeypatch.setattr(suffix_dedup, "SORTED_AT_ONCE", 300)
    monkeypatch.setattr(suffix_dedup, "PROBE_STRIDE", suffix_dedup.PROBE_BYTES)
    monkeypatch.setattr(suffix_dedup, "CROWDED_PROBES", probes)
    texts = edge_case_texts(width)
    deduped_df = remove_repeated_bytes(documents(spark, texts), width)
    assert collect_by_doc_id(deduped_df, *RESULT_COLUMNS) == brute_force.repeated_bytes(
        texts, width
    )


def test_anchors_are_sparse_and_cover_each_window_once():
    data = np.frombuffer(random_text(1, 30_000).encode(), np.uint8)
    batches = suffixes.find_anchors(data, np.array([0, 500, 550, len(data)]), 100)
    _, _, first_starts, last_starts = map(np.concatenate, zip(*batches))
    covered = [
        start for a, b in zip(first_starts, last_starts) for start in range(a, b + 1)
    ]
    assert covered == [*range(401), *range(550, len(data) - 99)]
    assert len(first_starts) < len(data) / 35


def test_job_matches_brute_force_on_sample_corpus(spark):
    actual = collect_by_doc_id(
        jobs.suffix_dedup(spark, sample_dir("sf0.01")),
        *RESULT_COLUMNS[:3],
        "kept_sha256",
    )
    expected = brute_force.repeated_bytes(sample_texts(), 100)
    assert actual == [
        (*counts, brute_force.sha256(kept_bytes)) for *counts, kept_bytes in expected
    ]
