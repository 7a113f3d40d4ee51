"""Tests for the integer packing used to exchange data between tasks."""

from itertools import chain

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from yearweave.llm import blocks


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
@example([[0, 127, 128], [], [2**56 - 1, 2**56, 2**63 - 1, -(2**63), -1]])
def test_packed_groups_can_be_read_in_any_order(groups):
    values = np.fromiter(chain(*groups), np.int64)
    sizes = np.array(list(map(len, groups)), int)
    packed = blocks.pack_groups(values, blocks.counts_to_offsets(sizes))
    unpacked, offsets = blocks.unpack_groups(packed[::-1])
    assert unpacked.tolist() == list(chain(*groups[::-1]))
    assert np.diff(offsets).tolist() == sizes[::-1].tolist()
