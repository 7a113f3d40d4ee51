"""Read and write store tables bucketed by a key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. Each table's schema and bucket spec are saved in
`store.notes`, and the table is registered in the catalog only while it is being written or opened.
Any session can therefore read the tables without a metastore.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yearweave.functions.columns import column, quoted
from yearweave.sources import files
from yearweave.sources.store import Store


def write_bucketed(
    store: Store, name: str, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Overwrite a table with one sorted file per bucket. Readers see it after the next commit.

    All tables in a store share one bucket count, `store.notes["n_buckets"]`, initialized to the
    session's number of shuffle partitions. Overwriting one table does not affect the others.
    """
    spark = store.spark
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = store.notes.setdefault("n_buckets", shuffle_partitions)

    def write(folder: str) -> None:
        writer = rows.repartition(n_buckets, *map(column, keys)).write.bucketBy(
            n_buckets, *keys
        )
        with _temp_table_name(spark) as table_name:
            writer.sortBy(*keys).saveAsTable(
                table_name, "parquet", path=files.resolve_path(spark, folder)
            )

    store.write_files(name, write)
    table_spec = {"columns": rows.schema.toNullable().toDDL(), "keys": list(keys)}
    store.notes.setdefault("bucketed", {})[name] = table_spec


def read_bucketed(store: Store, name: str) -> DataFrame:
    """Read a table written by `write_bucketed`, with one partition per bucket if the query benefits."""
    spark = store.spark
    table_spec = store.notes["bucketed"][name]
    keys = ", ".join(map(quoted, table_spec["keys"]))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({table_spec['columns']}) USING parquet CLUSTERED BY ({keys}) "
            f"SORTED BY ({keys}) INTO {store.notes['n_buckets']} BUCKETS LOCATION :folder",
            args={"folder": files.resolve_path(spark, store.parts(name)[0])},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its files are kept."""
    name = f"yearweave_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
