"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory, called a part. A commit is a small manifest file that lists
each table's parts, and readers use the latest commit. A failed run therefore leaves the committed
tables intact, and nothing is ever overwritten or deleted. A store supports one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearweave.functions.columns import quoted
from yearweave.sources import files
from yearweave.workspace import new_shared_folder


class Store:
    """The tables under `root` as of the latest commit, plus this instance's uncommitted changes.

    `number` is the commit count. `label` is the last commit's progress marker, such as a batch
    number or an edition, used to resume after a restart. `notes` is a metadata dictionary saved
    with every commit. Callers that rely on `label` or `notes` need a dedicated store.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_shared_folder(spark, "store")
        self._log = f"{self.root}/commits"
        commit = {"number": 0, "label": None, "tables": {}}
        if commit_files := files.list_names(spark, self._log):
            commit = json.loads(
                files.read_text(spark, f"{self._log}/{commit_files[-1]}")
            )
        self.number = commit["number"]
        self.label = commit["label"]
        self._tables = commit["tables"]
        self.notes = commit.get("notes", {})

    def parts(self, name: str) -> list[str]:
        """Return a table's part directories, oldest first, or an empty list if it is missing."""
        return [
            f"{self.root}/{part}"
            for part in self._tables.get(name, {}).get("parts", [])
        ]

    def read(self, name: str, first_part: int = 0) -> DataFrame:
        """Read a table's parts from index `first_part` onward."""
        if name not in self._tables:
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        schema = StructType.fromJson(self._tables[name]["schema"])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*self.parts(name)[first_part:]).select(
            *map(quoted, schema.names)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        first_part: int = 0,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Replace a table's parts from index `first_part` onward with `df`.

        Partitioned writes are rebalanced so that tasks do not each write a file per partition. Set
        `gather=False` to skip this shuffle if the rows are already clustered by `partition_by`.
        """
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and gather else df
        )
        self.write_files(
            name, output_df.write.partitionBy(*partition_by).parquet, first_part
        )
        self._tables[name]["schema"] = df.schema.jsonValue()

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Append `df` to a table as a new part."""
        self.replace(name, df, len(self.parts(name)), partition_by, gather)

    def write_files(
        self, name: str, write_fn: Callable[[str], None], first_part: int = 0
    ) -> None:
        """Write a new part in any format with `write_fn`, replacing parts from `first_part` on."""
        part = f"{name}/part_id=p{uuid4().hex}"
        write_fn(f"{self.root}/{part}")
        retained_parts = self._tables.get(name, {}).get("parts", [])[:first_part]
        self._tables[name] = {"parts": [*retained_parts, part]}

    def commit(self, label: str | int | None = None) -> None:
        """Atomically make all staged changes visible to readers."""
        number = self.number + 1
        manifest = {"tables": dict(self._tables), "notes": self.notes}
        commit_json = json.dumps({"number": number, "label": label} | manifest)
        files.create_text_file(
            self.spark, self._log, f"{number:012d}.json", commit_json
        )
        self.number, self.label = number, label


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that accepts one upsert per commit without a full rewrite each time.

    `merge` reduces rows to one per key. It must give the same result whether rows are merged all
    at once or incrementally. `bucket` derives a low-cardinality number from the key columns, which
    is used to partition the files.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    bucket: Callable[[], Column] | None = None

    def upsert(self, store: Store, df: DataFrame) -> None:
        """Merge `df` with the table's most recent parts.

        Parts are compacted like carries in a binary counter. After n upserts, both the number of
        parts and the number of rewrites per row are at most log2(n) + 1.
        """
        first_part = (store.number + 1).bit_count() - 1
        if store.parts(self.name)[first_part:]:
            df = df.unionByName(store.read(self.name, first_part).drop("bucket"))
        partition_columns = {"bucket": self.bucket()} if self.bucket else {}
        store.replace(
            self.name,
            self.merge(df).withColumns(partition_columns),
            first_part,
            list(partition_columns),
        )

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `keys` is given, prune buckets and return only matches."""
        df = store.read(self.name)
        if keys is not None:
            if self.bucket:
                buckets = keys.agg(F.collect_set(self.bucket())).first()[0]
                df = df.filter(F.col("bucket").isin(buckets))
            df = df.join(keys, keys.columns, "left_semi")
        df = df.drop("bucket")
        return self.merge(df) if len(store.parts(self.name)) > 1 else df


def save_tables(spark: SparkSession, root: str | None, **tables: DataFrame) -> Store:
    """Replace the named tables of a store in one commit."""
    store = Store(spark, root)
    for name, df in tables.items():
        store.replace(name, df)
    store.commit()
    return store


def save_files(
    spark: SparkSession, root: str | None, name: str, write_fn: Callable[[str], None]
) -> str:
    """Replace a set of files in a store and return the directory that `write_fn` wrote to."""
    store = Store(spark, root)
    store.write_files(name, write_fn)
    store.commit()
    return store.parts(name)[0]
