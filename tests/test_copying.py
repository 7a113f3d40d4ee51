"""Test that delivery streams files instead of loading them fully into memory."""

import hashlib
import tracemalloc
from random import Random

import pandas as pd

from yearweave.sources import objects


def test_copies_and_checksums_large_file_in_bounded_memory(tmp_path):
    content = Random(0).randbytes(20 * objects.CHUNK_BYTES + 1)
    (tmp_path / "part").write_bytes(content)
    requests = pd.DataFrame(
        [{"object_key": "a/b", "folder": tmp_path.as_uri(), "file_name": "part"}]
    )
    tracemalloc.start()
    try:
        (results,) = objects._copy_batches((tmp_path / "public").as_uri(), [requests])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    digest = hashlib.sha256(content).hexdigest()
    assert results.values.tolist() == [
        ["a/b", "delivered", "a/b", len(content), digest]
    ]
    assert (tmp_path / "public/a/b").read_bytes() == content
    assert peak_bytes < len(content) / 4
