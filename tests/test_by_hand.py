"""Test jobs on small inputs with hand-computed expected results."""

from datetime import UTC, datetime

from tests.support import INF, NAN, assert_rows_equal, make_observation, collect_rows
from yearweave.operators.data_checks import check_empty_rows
from yearweave.operators.repair import repair_panel
from yearweave.plans.analysis import jobs as analysis
from yearweave.plans.feed import jobs as feed
from yearweave.plans.panel import jobs as panel
from yearweave.plans.quality import jobs as quality
from yearweave.schema import ENERGY_COLUMN, FUEL_COLUMNS
from yearweave.sources.store import Store
from yearweave.sources.tables import read_table


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_leaf_entities(*names: str) -> list[dict]:
    return [{"country": name, "kind": "leaf"} for name in names]


def test_merge_prefers_primary_provider_then_latest_version_then_correction(
    spark, tables
):
    observations = [
        make_observation(version="2", value=1.0),
        make_observation(version="2", value=10.0, unit="MtC", entity="ARDEN"),
        make_observation(version="2", value=NAN),
        make_observation(version="1", value=3.0),
        make_observation(
            measure=ENERGY_COLUMN, provider="power_almanac", version="1", value=4.0
        ),
        make_observation(
            measure=ENERGY_COLUMN, provider="fuel_bureau", version="9", value=5.0
        ),
        make_observation(
            measure=ENERGY_COLUMN, provider="fuel_bureau", year=2001, value=6.0
        ),
    ]
    aliases = table("raw_name standard_name", ("ARDEN", "Arden"))
    data_dir = tables(observations=observations, aliases=aliases)
    merged_df = feed.merge_sources(spark, data_dir).select(
        "country", "year", "co2", ENERGY_COLUMN
    )
    assert_rows_equal(
        merged_df, [("Arden", 2000, 36.64, 4.0), ("Arden", 2001, None, 6.0)]
    )
    assert_rows_equal(
        feed.combine_energy_sources(spark, data_dir),
        [
            ("Arden", 2000, 4.0, "power_almanac", 1.25),
            ("Arden", 2001, 6.0, "fuel_bureau", None),
        ],
    )


def test_reverted_value_starts_new_validity_interval(spark, tables):
    version_values = zip("122345", (1.0, 8.0, 1.0, 2.0, 1.0, 1.0))
    observations = [
        make_observation(version=version, value=value)
        for version, value in version_values
    ]
    history_df = feed.revision_history(spark, tables(observations=observations))
    intervals_df = history_df.select("valid_from", "valid_to", "value", "editions")
    assert_rows_equal(
        intervals_df, [("1", "3", 1.0, 2), ("3", "4", 2.0, 1), ("4", None, 1.0, 2)]
    )


def test_as_of_values_use_only_rows_sent_before_cutoff(spark, tables):
    cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    observations = [
        make_observation(version="2", value=2.0),
        make_observation(version="1", value=1.0),
        make_observation(version="3", value=3.0, sent_at=cutoff),
        make_observation(year=2001, sent_at=cutoff),
    ]
    as_of_df = feed.values_as_of(spark, tables(observations=observations), cutoff)
    assert_rows_equal(
        as_of_df, [("carbon_ledger", "Arden", 2000, "co2", "2", 2.0, "3", 3.0)]
    )


def test_population_is_interpolated_but_never_extrapolated(spark, tables):
    data_dir = tables(
        panel=table(
            "country year co2", *(("A", year, 3.0) for year in (1899, 1900, 1905, 1921))
        ),
        denominators=table(
            "country year population",
            ("A", 1900, 10**6),
            ("A", 1905, 0),
            ("A", 1920, 3 * 10**6),
        ),
    )
    assert_rows_equal(
        panel.interpolate_population(spark, data_dir).drop("country"),
        [
            (1899, None, "none", None),
            (1900, 1e6, "given", 3.0),
            (1905, 1.5e6, "interpolated", 2.0),
            (1921, None, "none", None),
        ],
    )


def test_inequality_and_fair_shares_are_population_weighted(spark, tables):
    rows = [("A", 1, 3.0, 3), ("B", 1, 5.0, 1), ("A", 3, 2.0, 1)]
    rows += [("C", 1, INF, 1), ("World", 1, 8.0, 4)]
    scaled_rows = [(*row[:3], row[3] * 10**6) for row in rows]
    data_dir = tables(
        panel=table("country year co2 population", *scaled_rows),
        entities=make_leaf_entities(*"ABC"),
    )
    inequality_df = analysis.emissions_inequality(spark, data_dir)
    assert_rows_equal(inequality_df, [(1, 2, 4 * 10**6, 2.0, 1.0, 1.0, 5.0, 0.375)])
    assert_rows_equal(
        analysis.fair_share_emissions(spark, data_dir),
        [
            ("A", 1, 6.0, 3.0, 6.0, 0.5),
            ("A", 3, 2.0, 5.0, 8.0, 0.625),
            ("B", 1, 2.0, 5.0, 2.0, 2.5),
        ],
    )


def test_empty_row_check_flags_only_rows_without_numeric_values(spark, tables):
    rows = [
        ("A", 1, "AAA"),
        ("A", 2, None, NAN),
        ("A", 3, None, 0.0),
        ("A", 4, None, None, 5),
    ]
    data_dir = tables(panel=table("country year iso_code co2 population", *rows))
    assert_rows_equal(
        quality.check_empty_rows(spark, data_dir), [("A", 1, "AAA"), ("A", 2, None)]
    )


def test_group_coverage_counts_members_missing_from_panel(spark, tables):
    names = [f"member {i}" for i in range(55)]
    population_rows = [*((name, 1909, 100) for name in names), (names[0], 1910, 100)]
    data_dir = tables(
        entities=make_leaf_entities(*names),
        country_groups=[{"group_name": "G"}],
        memberships=[{"group_name": "G", "country": name} for name in names],
        panel=table(
            "country year co2",
            (names[0], 1909, 1),
            (names[1], 1909),
            (names[0], 1910, 1),
        ),
        denominators=table(
            "country year population", *population_rows, *population_rows
        ),
    )
    expected = [("G", 1909, "co2", 55, 1, 100 / 55), ("G", 1910, "co2", 55, 1, None)]
    assert_rows_equal(panel.group_coverage(spark, data_dir), expected)


def test_repair_records_every_change_in_log_or_quarantine(spark, tables, tmp_path):
    rows = [
        ("Arden", 1, -1.0, 2.0),
        ("Older", 1, 9.0, None),
        ("Old", 1, 5.0, 3.0),
        ("Borin", 1, -4.0, NAN),
        ("BURMA", 1, 1.0, None),
        ("Ping", 1, 0.0, None),
        ("Unknown", 1, None, -6.0),
    ]
    aliases = [("Older", "Old"), ("Old", "Arden"), ("Ping", "Pong"), ("Pong", "Ping")]
    data_dir = tables(
        panel=table("country year co2 methane", *rows),
        aliases=table("raw_name standard_name", *aliases),
    )
    repaired_df = panel.repair_panel(spark, data_dir, str(tmp_path))
    expected = [("Arden", 5.0, 2.0, 1), ("Unknown", None, -6.0, 0)]
    assert_rows_equal(
        repaired_df.select("country", "co2", "methane", "blanked"), expected
    )
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store.read("panel_quarantine").select("country", "co2", "reason"),
        [
            ("Borin", -4.0, "empty_row"),
            ("BURMA", 1.0, "retired_name"),
            ("Ping", 0.0, "looping_name"),
        ],
    )
    assert_rows_equal(
        store.read("repair_log").drop("year"),
        [
            ("Arden", "blanked", "co2", "-1.0", None),
            ("Borin", "blanked", "co2", "-4.0", None),
            ("Old", "renamed", "country", "Old", "Arden"),
            ("Older", "renamed", "country", "Older", "Arden"),
            ("Old", "overruled", "methane", "3.0", "2.0"),
            ("Older", "overruled", "co2", "9.0", "5.0"),
        ],
    )


def test_repair_is_idempotent(spark, awkward_dir):
    repaired_df = panel.repair_panel(spark, awkward_dir).drop("blanked")
    second_pass = repair_panel(
        repaired_df, read_table(spark, awkward_dir, "aliases"), ("co2", *FUEL_COLUMNS)
    )
    assert_rows_equal(
        second_pass.repaired_panel.drop("blanked"), collect_rows(repaired_df)
    )
    assert check_empty_rows(repaired_df).isEmpty()
    assert second_pass.panel_quarantine.isEmpty() and second_pass.repair_log.isEmpty()
