"""Tests for entity resolution by fuzzy name matching and time series similarity."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest

from tests.brute_force import edit_distance
from tests.support import (
    NAN,
    assert_rows_equal,
    make_observation,
    collect_rows,
    sample_dir,
    read_table_rows,
)
from yearweave.operators import series_matching
from yearweave.operators.series_matching import (
    compute_agreement,
    compute_agreement_upper_bound,
    log_odds,
)
from yearweave.operators.spelling import find_substring_matches
from yearweave.plans.archive.jobs import detect_entity_splits
from yearweave.plans.names.jobs import match_entities_by_series, suggest_aliases
from yearweave.workspace import create_literal_df


def test_alias_suggestions_match_brute_force(spark, data_dir):
    countries = [row["country"] for row in read_table_rows(data_dir, "entities")]
    known_names = {
        *countries,
        *(row["raw_name"] for row in read_table_rows(data_dir, "aliases")),
    }
    ids_by_name = defaultdict(set)
    for row in read_table_rows(data_dir, "observations"):
        if (row["entity"] or "").strip(" ") and row["entity"] not in known_names:
            ids_by_name[row["entity"]].add(row["obs_id"])

    def find_closest_match(name: str) -> tuple:
        normalized = name.strip(" ").lower()
        distance, country = min(
            (edit_distance(normalized, c.strip(" ").lower()), c) for c in countries
        )
        return (country, distance) if distance <= 2 else (None, None)

    expected = [
        (name, len(ids_by_name[name]), *find_closest_match(name))
        for name in ids_by_name
    ]
    assert_rows_equal(suggest_aliases(spark, data_dir), expected)


def test_recovers_held_out_aliases(spark, tables):
    sample = {
        n: read_table_rows(sample_dir("sf0.01"), n)
        for n in ("observations", "entities", "panel")
    }
    countries = {row["country"] for row in sample["entities"]}
    aliases = read_table_rows(sample_dir("sf0.01"), "aliases")
    ground_truth = {row["raw_name"]: row["standard_name"] for row in aliases}

    matches = collect_rows(
        match_entities_by_series(spark, tables(**sample)).select("entity", "country")
    )
    labelled_pairs = [
        (country, ground_truth[name])
        for name, country in matches
        if ground_truth.get(name) in countries
    ]
    n_correct = sum(predicted == expected for predicted, expected in labelled_pairs)
    assert len(labelled_pairs) > 100
    assert n_correct >= 0.9 * len(labelled_pairs)
    assert n_correct >= 0.99 * sum(
        predicted is not None for predicted, _ in labelled_pairs
    )


def test_value_match_takes_precedence_over_similar_spelling(spark, tables):
    rng = Random(0)
    names = ("Arden", "Borin", "other")
    series = {name: [rng.uniform(1, 9) for _ in range(12)] for name in names}
    series |= dict.fromkeys(("Twin A", "Twin B"), [5.0] * 12)
    observed = {
        "Ardn": series["Arden"],
        "Ardem": series["Borin"],
        "Ardeny": series["other"],
        "borin": [0.0],
        "Either twin": series["Twin A"],
        "Twin Bee": series["Twin B"],
        "Ardenn": [NAN],
    }
    del series["other"]
    data_dir = tables(
        entities=[{"country": name, "kind": "leaf"} for name in series],
        panel=[
            {"country": name, "year": year, "co2": value}
            for name in series
            for year, value in enumerate(series[name])
        ],
        observations=[
            make_observation(
                entity=name, year=year, value=value * 1.004 / 3.664, unit="MtC"
            )
            for name in observed
            for year, value in enumerate(observed[name])
        ],
    )
    assert_rows_equal(
        match_entities_by_series(spark, data_dir).select("entity", "country", "basis"),
        [
            ("Ardn", "Arden", "both"),
            ("Ardem", "Borin", "values"),
            ("Ardeny", None, None),
            ("borin", "Borin", "spelling"),
            ("Either twin", None, "ambiguous"),
            ("Twin Bee", "Twin B", "both"),
            ("Ardenn", "Arden", "spelling"),
        ],
    )


def test_substring_matches_equal_brute_force(spark, as_if_large):
    rng = Random(0)
    texts, patterns = (
        sorted(
            {
                "".join(rng.choices("aé 🌍", k=rng.randint(0, max_length)))
                for _ in range(60)
            }
        )
        for max_length in (12, 5)
    )
    input_dfs = (
        create_literal_df(spark, zip([*names, None]), "name string")
        for names in (texts, patterns)
    )
    expected = [
        (text, pattern)
        for text in texts
        for pattern in patterns
        if pattern and pattern in text
    ]
    assert_rows_equal(find_substring_matches(*input_dfs), expected)


def test_long_form_name_matches_without_shared_fingerprint(spark, tables):
    # A single-value series has only its finest-grained fingerprint, which a 1% difference changes.
    published = {"Arden": 10.0, "Borin": 50.0}
    observed = {"Republic of Arden": 10.1, "Upper Borin": 7.0}
    data_dir = tables(
        entities=[{"country": name, "kind": "leaf"} for name in published],
        panel=[
            {"country": name, "year": 2000, "co2": published[name]}
            for name in published
        ],
        observations=[
            make_observation(entity=name, value=observed[name]) for name in observed
        ],
    )
    assert_rows_equal(
        match_entities_by_series(spark, data_dir).select("entity", "country", "basis"),
        [("Republic of Arden", "Arden", "both"), ("Upper Borin", None, None)],
    )


def test_upper_bound_never_underestimates_agreement_and_prunes_other_magnitudes(spark):
    rng = Random(0)
    scales = {f"P{n}": 1.12**n for n in range(12)} | {"negative": -1.0, "huge": 1e3}
    cells = [
        (
            name,
            indicator,
            year,
            rng.choice([0.0, NAN, *[scale * rng.gauss(1, 0.01)] * 8]),
        )
        for (name, scale), indicator, year in product(
            scales.items(), "ab", range(-11, 12)
        )
        if rng.random() < 0.8
    ]
    series_df = create_literal_df(
        spark, cells, "name string, indicator string, year int, value double"
    )
    pairs_df = create_literal_df(
        spark, product(scales, scales), "name string, target string"
    )
    exact = sorted(
        collect_rows(compute_agreement(pairs_df, series_df, series_df, max_bias=0.25))
    )
    bounds = sorted(
        collect_rows(
            compute_agreement_upper_bound(pairs_df, series_df, series_df, 0.25)
        )
    )

    assert [row[:3] for row in bounds] == [row[:3] for row in exact]
    assert all(bound[3] >= row[3] for bound, row in zip(bounds, exact, strict=True))
    assert [
        target
        for name, target, _, max_agreeing in bounds
        if name == "huge" and max_agreeing
    ] == ["huge"]


@pytest.mark.parametrize("n_places", [5, 150])
def test_series_is_compared_with_all_entities_sharing_a_fingerprint(
    spark, tables, n_places
):
    # All entities share the first 12 values. The last observed value is 2% off that of
    # "Place 3": within the match tolerance, but the pair shares no distinguishing fingerprint.
    common_prefix = [10.0 + year for year in range(12)]
    series = {f"Place {n}": [*common_prefix, 30 * 1.1**n] for n in range(n_places)}
    observed = {
        "Known by its end": [*common_prefix, series["Place 3"][-1] * 0.98],
        "Any of them": common_prefix,
        "None of them": [*common_prefix[:3], *[0.5] * 10],
    }
    data_dir = tables(
        entities=[{"country": name, "kind": "leaf"} for name in series],
        panel=[
            {"country": name, "year": year, "co2": value}
            for name in series
            for year, value in enumerate(series[name])
        ],
        observations=[
            make_observation(entity=name, year=year, value=value / 3.664, unit="MtC")
            for name in observed
            for year, value in enumerate(observed[name])
        ],
    )
    matches_df = match_entities_by_series(spark, data_dir)
    assert_rows_equal(
        matches_df.select("entity", "country", "basis", "agreeing_cells"),
        [
            ("Known by its end", "Place 3", "values", 13),
            ("Any of them", None, "ambiguous", 12),
            ("None of them", None, None, None),
        ],
    )


@pytest.fixture(scope="module")
def histories() -> dict[str, tuple[dict, dict, list[tuple]]]:
    """Map each dataset to its old release series, new release series and expected changes."""
    rng = Random(0)
    a, b, c, d, e = ([rng.uniform(10, 90) for _ in range(6)] for _ in range(5))
    short_series = [[rng.uniform(10, 90) for _ in range(6)] for _ in range(300)]
    long_series = [[rng.uniform(10, 90) for _ in range(30)] for _ in range(40)]

    def sum_series(*parts):
        return [sum(values) for values in zip(*parts)]

    def scale(series, factor):
        return [value * factor for value in series]

    return {
        "revised rename": (
            {"Old": a, "Gone": b, "Same": c},
            {"New": scale(a, 1.005), "Fresh": d, "Same": c},
            [("Old", "renamed", "New"), ("Gone", "dropped", None)],
        ),
        "uneven split": (
            {"Union": sum_series(a, b, c), "Old": d},
            {"A": a, "B": b, "C": c, "New": d},
            [*(("Union", "split", part) for part in "ABC"), ("Old", "renamed", "New")],
        ),
        "two splits by shares": (
            {"A": a, "B": b},
            {"A1": scale(a, 0.7), "A2": scale(a, 0.3), "Fresh": e}
            | dict.fromkeys(("B1", "B2"), scale(b, 0.5)),
            [(parent, "split", parent + suffix) for parent in "AB" for suffix in "12"],
        ),
        "merger": (
            {"A": a, "B": b},
            {"AB": sum_series(a, b)},
            [(old, "merged", "AB") for old in "AB"],
        ),
        "annexation": (
            {"Big": a, "Small": b},
            {"Big": sum_series(a, b)},
            [("Small", "merged", "Big")],
        ),
        "mass renaming": (
            {f"old {i}": series for i, series in enumerate(short_series)},
            {f"new {i}": series for i, series in enumerate(short_series)},
            [(f"old {i}", "renamed", f"new {i}") for i in range(len(short_series))],
        ),
        "split beside a newcomer": (
            {"U": sum_series(a, b)},
            {"A": a, "B": b, "Fresh": c},
            [("U", "split", part) for part in "AB"],
        ),
        "two uneven splits": (
            {"U": sum_series(a, b), "V": sum_series(c, d)},
            {"U1": a, "U2": b, "V1": c, "V2": d},
            [(parent, "split", parent + suffix) for parent in "UV" for suffix in "12"],
        ),
        "merger beside a drop": (
            {"A": a, "B": b, "Gone": c},
            {"AB": sum_series(a, b)},
            [("A", "merged", "AB"), ("B", "merged", "AB"), ("Gone", "dropped", None)],
        ),
        "two annexed by one": (
            {"Big": scale(a, 50), "A": b, "B": c, "Same": d},
            {"Big": sum_series(scale(a, 50), b, c), "Same": d},
            [(old, "merged", "Big") for old in "AB"],
        ),
        "restated rename": (
            {"Old": a},
            {"New": scale(a, 1.03)},
            [("Old", "renamed", "New")],
        ),
        "restated annexation": (
            {"Big": a, "Small": b, "C": c, "D": d, "Gone": e},
            {
                n: scale(s, 1.2)
                for n, s in {"Big": sum_series(a, b), "C": c, "D": d}.items()
            },
            [("Small", "merged", "Big"), ("Gone", "dropped", None)],
        ),
        "twins": (
            dict.fromkeys("ABCDE", a),
            dict.fromkeys("abcde", a),
            [(old, "renamed", old.lower()) for old in "ABCDE"],
        ),
        "split among many newcomers": (
            {"U": sum_series(*long_series[20:24]), "Gone": long_series[0]},
            {f"new {i}": long_series[i] for i in range(1, 40)},
            [
                *(("U", "split", f"new {n}") for n in range(20, 24)),
                ("Gone", "dropped", None),
            ],
        ),
        "only growth": ({"A": a}, {"A": b, "Fresh": a}, []),
    }


def test_removed_entities_are_classified_by_series_values(spark, tables, histories):
    def to_csv(entities: dict) -> str:
        lines = [
            f"{n},{y},,{v:.3f}"
            for n in entities
            for y, v in enumerate(entities[n], start=2015)
        ]
        return "\n".join(["country,year,iso_code,co2", *lines])

    releases = [
        (name, release)
        for name, history in histories.items()
        for release in history[:2]
    ]
    archive = [
        {
            "release_id": release_id,
            "dataset": name,
            "version": "2020",
            "data_csv": to_csv(entities),
        }
        for release_id, (name, entities) in enumerate(releases)
    ]
    result_df = detect_entity_splits(spark, tables(release_archive=archive))
    expected = [
        (name, *change) for name, history in histories.items() for change in history[2]
    ]
    assert_rows_equal(
        result_df.select("dataset", "country", "fate", "successor"), expected
    )
    assert_rows_equal(result_df.filter("ambiguous").select("dataset"), [("twins",)] * 5)


def test_subset_sums_among_many_candidates_are_found_or_marked_unresolved(
    spark, tables
):
    rng = Random(1)
    candidates = {f"P{n}": [rng.uniform(10, 90) for _ in range(8)] for n in range(300)}
    pair_sum = [a + b for a, b in zip(candidates["P7"], candidates["P200"])]
    histories = {
        "split": ({"U": pair_sum, "Tiny": [1.0] * 8}, candidates),
        "merger": (candidates, {"U": pair_sum}),
        "large": ({"U": [rng.uniform(240, 260) for _ in range(8)]}, candidates),
    }
    releases = [
        (name, release) for name, history in histories.items() for release in history
    ]
    archive = []
    for release_id, (name, entities) in enumerate(releases):
        lines = [
            f"{n},{y},,{v:.3f}"
            for n in entities
            for y, v in enumerate(entities[n], start=2015)
        ]
        csv_text = "\n".join(["country,year,iso_code,co2", *lines])
        archive.append(
            {
                "release_id": release_id,
                "dataset": name,
                "version": "2020",
                "data_csv": csv_text,
            }
        )
    result_df = detect_entity_splits(spark, tables(release_archive=archive))
    expected = [
        *(("split", "U", "split", part) for part in ("P7", "P200")),
        ("split", "Tiny", "dropped", None),
        *(("merger", part, "merged", "U") for part in ("P7", "P200")),
        *(
            ("merger", other, "dropped", None)
            for other in candidates.keys() - {"P7", "P200"}
        ),
        ("large", "U", "unresolved", None),
    ]
    assert_rows_equal(
        result_df.select("dataset", "country", "fate", "successor"), expected
    )


@pytest.mark.parametrize("cells_per_block", [400, 10**6])
def test_emits_only_pairs_meeting_log_odds_threshold(
    spark, monkeypatch, cells_per_block
):
    monkeypatch.setattr(series_matching, "CELLS_PER_BLOCK", cells_per_block)
    rng = Random(0)
    names = [f"P{n}" for n in range(30)]
    cells = [
        (name, indicator, year, rng.choice([-1, *[1.02**n] * 30]) * rng.gauss(1, 0.009))
        for (n, name), indicator, year in product(
            enumerate(names), "ab", range(-11, 12)
        )
        if rng.random() < 0.8
    ]
    series_df = create_literal_df(
        spark, cells, "name string, indicator string, year int, value double"
    )
    pairs_df = create_literal_df(
        spark, product(names, names), "name string, target string"
    )
    expected = collect_rows(
        compute_agreement(pairs_df, series_df, series_df, max_bias=0.25).filter(
            log_odds() >= 5
        )
    )
    assert len(names) < len(expected) < len(names) ** 2 / 2
    assert_rows_equal(
        compute_agreement_upper_bound(
            series_df.select("name"), series_df, series_df, 0.25, 0.02, 5
        ),
        expected,
    )
