"""Tests for merging wide tables, with and without bucketing."""

import pytest
from pyspark.errors import PySparkException

from tests.support import NAN, assert_rows_equal, physical_plan, settings
from yearweave.operators.wide_merge import combine_tables, merge_tables
from yearweave.schema import KEY_COLUMNS
from yearweave.sources.bucketed import read_bucketed, write_bucketed
from yearweave.sources.store import Store
from yearweave.workspace import create_literal_df

EXPECTED_MERGED_ROWS = [
    ("A", 1, ["carbon", "energy", "people"], 1.0, 10.0, 7),
    ("A", 2, ["carbon"], None, None, None),
    ("B", 1, ["energy", "people"], None, 20.0, 8),
    ("C", 1, ["people"], None, None, 9),
]


def table(spark, measure_schema: str, *rows: tuple):
    return create_literal_df(spark, rows, f"country string, year int, {measure_schema}")


@pytest.fixture
def sources(spark):
    return {
        "carbon": table(spark, "co2 double", ("A", 1, 1.0), ("A", 2, None)),
        "energy": table(spark, "`use.total` double", ("A", 1, 10.0), ("B", 1, 20.0)),
        "people": table(
            spark, "population long", ("A", 1, 7), ("B", 1, 8), ("C", 1, 9)
        ),
    }


def test_merge_keeps_all_keys_and_shuffles_each_table_once(sources):
    merged = merge_tables(sources)
    assert physical_plan(merged).count("Exchange") == len(sources) + 1
    assert_rows_equal(merged, EXPECTED_MERGED_ROWS)


def test_bucketed_tables_merge_without_shuffle(spark, sources, tmp_path):
    store = Store(spark, f"{tmp_path}/it's here")
    for name, df in sources.items():
        write_bucketed(
            store, name, df.limit(0) if name == "energy" else df, KEY_COLUMNS
        )
    store.commit()

    with settings(spark, {"spark.sql.shuffle.partitions": 13}):
        reopened_store = Store(spark, store.root)
        write_bucketed(reopened_store, "energy", sources["energy"], KEY_COLUMNS)
        reopened_store.commit()
        merged = merge_tables(
            {n: read_bucketed(Store(spark, store.root), n) for n in sources}
        )
        plan = physical_plan(merged)
        assert "Exchange" not in plan and plan.count("SortMergeJoin") == len(sources)
        assert_rows_equal(merged, EXPECTED_MERGED_ROWS)
    assert not spark.catalog.listTables()


def test_merge_rejects_duplicate_measure_columns(spark, sources):
    with pytest.raises(ValueError, match="co2"):
        merge_tables(sources | {"rival": table(spark, "CO2 double")})


@pytest.mark.parametrize("keys", [[("D", 1), ("D", 1)], [(None, 1)]])
def test_merge_fails_on_duplicate_or_null_join_key(spark, sources, keys):
    invalid_df = table(spark, "gdp double", *((*key, 1.0) for key in keys))
    with pytest.raises(PySparkException, match="Null or repeated key"):
        merge_tables(sources | {"money": invalid_df}).select("co2").collect()


def test_combine_coalesces_sources_in_priority_order_without_shuffle(spark, tmp_path):
    model_schema = "co2 double, `use.total` double"
    ranked_sources = {
        "survey": table(
            spark, "co2 double", ("A", 1, 0.0), ("A", 2, NAN), ("A", 3, None)
        ),
        "model": table(
            spark,
            model_schema,
            ("A", 1, 5.0, 50.0),
            ("A", 2, 6.0, NAN),
            ("B", 1, None, 70.0),
        ),
        "archive": table(spark, "co2 double", ("A", 2, 8.0), ("B", 1, 9.0)),
    }
    store = Store(spark, str(tmp_path))
    for name, df in ranked_sources.items():
        write_bucketed(store, name, df, KEY_COLUMNS)
    combined = combine_tables(
        {name: read_bucketed(store, name) for name in ranked_sources}
    )

    assert "Exchange" not in physical_plan(combined)
    assert combined.columns == [
        *KEY_COLUMNS,
        "sources",
        "co2",
        "co2_source",
        "use.total",
    ]
    assert_rows_equal(
        combined,
        [
            ("A", 1, ["survey", "model"], 0.0, "survey", 50.0),
            ("A", 2, ["survey", "model", "archive"], 6.0, "model", None),
            ("A", 3, ["survey"], None, None, None),
            ("B", 1, ["model", "archive"], 9.0, "archive", 70.0),
        ],
    )


@pytest.mark.parametrize(
    "measure", ["CO2 double", "co2_source string", "sources string"]
)
def test_combine_rejects_column_name_collisions(spark, sources, measure):
    with pytest.raises(ValueError, match="would repeat"):
        combine_tables(
            sources | {"rival": sources["carbon"], "odd": table(spark, measure)}
        )
