"""An append-only history of loads that supports key lookups without a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.operators.balance import lookup
from yearweave.operators.key_filters import build_bloom_filters, probe_bloom_filters
from yearweave.sources.store import Store
from yearweave.workspace import materialize

# Compact a run with all newer runs once their combined size reaches this multiple of its own.
MERGE_GROWTH_FACTOR = 4


class KeyedHistory:
    """All loaded rows, kept in a dedicated store with a Bloom filter for each partition.

    Each load is bucketed by a hash of `locality`, a subset of the `key` columns. Choose columns
    whose values are shared by rows sent together, so that a load's duplicates fall in few buckets.
    The number of buckets is fixed when the history is created. Keys must not be null.

    Successive loads are compacted into runs of increasing size, so both the number of filters
    probed per key and the write amplification grow only logarithmically with the history's size.
    """

    def __init__(
        self,
        store: Store,
        key: Sequence[str],
        locality: Sequence[str],
        n_buckets: int | None = None,
    ):
        if not set(locality) <= set(key):
            raise ValueError(
                "Equal keys must share a part, so the locality must lie in the key"
            )
        n_buckets = n_buckets or int(
            store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        layout = {"key": list(key), "locality": list(locality)}
        if store.notes.setdefault("layout", layout) != layout:
            raise ValueError(
                f"The history in {store.root} is kept by {store.notes['layout']}"
            )
        if len(store.notes.get("run_rows", [])) != len(store.parts("rows")):
            raise ValueError(
                f"The store in {store.root} does not record the sizes of its runs"
            )
        if store.parts("filters") and "n_blocks" not in store.read("filters").columns:
            raise ValueError(
                f"The history in {store.root} has older filters; load it again"
            )
        self._store = store
        self._key = list(key)
        self._locality = list(locality)
        self._n_buckets = store.notes.setdefault("n_buckets", n_buckets)

    def add(self, load: DataFrame) -> None:
        """Write a load's rows and Bloom filters in a single commit."""
        self.stage(load)
        self._store.commit()

    def stage(self, load: DataFrame) -> None:
        """Stage a load's rows and Bloom filters for the store's next commit."""
        store = self._store
        df = load.withColumn("bucket", self._bucket())
        sizes = store.notes["run_rows"] = merged_runs(
            store.notes.get("run_rows", []), load.count()
        )
        run = len(sizes) - 1
        if store.parts("rows")[run:]:
            df = df.unionByName(store.read("rows", run))
        store.replace("rows", df, run, partition_by=["bucket"])
        filters = build_bloom_filters(
            store.read("rows", run).select("bucket", self._hash())
        )
        store.replace("filters", filters.withColumn("run", F.lit(run)), run, ["bucket"])

    def rows_sharing_keys(self, load: DataFrame) -> DataFrame:
        """Return exactly the stored rows with a key in `load`, scanning only candidate buckets."""
        if not (run_paths := self._store.parts("rows")):
            return load.limit(0)
        distinct_keys = load.select(self._key).distinct()
        keys = materialize(distinct_keys.select("*", self._bucket(), self._hash()))
        (load_buckets,) = keys.agg(F.collect_set("bucket")).first()
        filters = self._store.read("filters").filter(F.col("bucket").isin(load_buckets))
        hits = materialize(
            probe_bloom_filters(filters, keys.select("bucket", "key_hash"), "run")
        )

        candidates = hits.groupBy("run").agg(F.collect_set("bucket")).collect()
        paths = [
            f"{run_paths[run]}/bucket={bucket}"
            for run, buckets in candidates
            for bucket in buckets
        ]
        stored_df = self._store.spark.read.schema(load.schema).parquet(*paths)
        candidate_keys = materialize(
            keys.join(hits, "key_hash", "left_semi").select(self._key)
        )
        return lookup(stored_df, candidate_keys, self._key, "left_semi").select(
            load.columns
        )

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self._locality), self._n_buckets)
            .cast("int")
            .alias("bucket")
        )

    def _hash(self) -> Column:
        return F.xxhash64(*self._key).alias("key_hash")


def merged_runs(sizes: Sequence[int], load_rows: int) -> list[int]:
    """Return each run's row count after adding a load, oldest first. Only the last run is new."""
    for run, size in enumerate(sizes):
        if (merged_size := sum(sizes[run:]) + load_rows) >= MERGE_GROWTH_FACTOR * size:
            return [*sizes[:run], merged_size]
    return [*sizes, load_rows]
