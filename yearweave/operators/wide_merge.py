"""Full outer joins across multiple wide measure tables."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import column
from yearweave.operators.layout import normalize_missing
from yearweave.schema import KEY_COLUMNS


def merge_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Full outer join the named tables, listing in `sources` the tables that contain each key.

    Raises ValueError if a measure appears in more than one table. A null key, or a duplicate key
    within a table, fails the job at execution time, since a join would silently multiply its rows.

    A full outer join loses its inputs' partitioning, so chaining them reshuffles the intermediate
    result at every step. Instead, the tables are sort-merge joined to the union of their keys.
    Each is then shuffled once, or not at all if they are identically bucketed by the join keys.
    """
    measures = (
        name for table in tables.values() for name in table.columns if name not in keys
    )
    _check_unique_columns([*keys, "sources", *measures])
    merged_df = _build_key_spine(tables, keys)
    for table in tables.values():
        merged_df = merged_df.join(table.hint("merge"), list(keys), "left")
    return merged_df


def combine_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Join like `merge_tables`, coalescing shared measures. Earlier tables take precedence.

    Each cell takes the first value that is neither null nor NaN, so a later table fills in missing
    cells as well as missing rows. A measure found in several tables is followed by a
    `<measure>_source` column naming the table the value came from. Shuffle behavior is the same as
    for `merge_tables`.
    """
    prefixed_tables, candidates_by_measure = {}, {}
    for index, (source, table) in enumerate(tables.items()):
        measures = [name for name in table.columns if name not in keys]
        measure_cols = [column(name).alias(f"{index}:{name}") for name in measures]
        prefixed_tables[source] = normalize_missing(table).select(
            *map(column, keys), *measure_cols
        )
        for name in measures:
            candidates_by_measure.setdefault(name, {})[source] = column(
                f"{index}:{name}"
            )

    output_fields = [
        field
        for name, candidates in candidates_by_measure.items()
        for field in _coalesce_measure(name, candidates)
    ]
    _check_unique_columns([*keys, "sources", *(name for name, _ in output_fields)])
    measure_cols = (value.alias(name) for name, value in output_fields)
    return merge_tables(prefixed_tables, keys).select(
        *map(column, keys), "sources", *measure_cols
    )


def _coalesce_measure(
    measure: str, candidates: Mapping[str, Column]
) -> Iterator[tuple[str, Column]]:
    yield measure, F.coalesce(*candidates.values())
    if len(candidates) > 1:
        source_labels = (
            F.when(value.isNotNull(), source) for source, value in candidates.items()
        )
        yield f"{measure}_source", F.coalesce(*source_labels)


def _check_unique_columns(columns: Sequence[str]) -> None:
    counts = Counter(name.lower() for name in columns)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"The merged table would repeat the columns {duplicates}")


def _build_key_spine(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    # Alias the keys: a union preserves its inputs' bucketing only if they have no table qualifier.
    key_cols = [F.col(f"_key_{index}") for index in range(len(keys))]
    aliased_keys = [
        column(name).alias(f"_key_{index}") for index, name in enumerate(keys)
    ]
    tagged_dfs = (
        tables[name].select(*aliased_keys, F.lit(name).alias("sources"))
        for name in tables
    )
    row_counts = {name: F.count_if(F.col("sources") == name) for name in tables}
    spine_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*key_cols)
        .agg(
            F.array_compact(
                F.array(*(F.when(row_counts[name] > 0, name) for name in tables))
            ).alias("sources"),
            F.array_max(F.array(*row_counts.values())).alias("_most_rows"),
        )
    )
    is_valid_key = reduce(
        lambda acc, key_col: acc & key_col.isNotNull(),
        key_cols,
        F.col("_most_rows") == 1,
    )
    error_message = F.concat(
        F.lit("Null or repeated key: "), F.to_json(F.struct(*key_cols, "sources"))
    )
    validated_df = spine_df.filter(F.assert_true(is_valid_key, error_message).isNull())
    return validated_df.drop("_most_rows").toDF(*keys, "sources")
