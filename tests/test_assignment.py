"""Test one-to-one assignment of unknown names against a brute-force search."""

import random
from collections import defaultdict
from functools import cache

import duckdb

from tests.brute_force import edit_distance
from tests.support import (
    assert_rows_equal,
    make_observation,
    collect_rows,
    sample_dir,
    read_table_rows,
)
from yearweave.operators import assignment
from yearweave.operators.spelling import find_fuzzy_matches
from yearweave.plans.names import jobs
from yearweave.workspace import create_literal_df


def brute_force_assignment(costs: list[dict]) -> tuple[int, int]:
    """Return the size and total cost of a minimum-cost maximum matching."""
    remaining_choices = [
        frozenset().union(*costs[name:]) for name in range(len(costs) + 1)
    ]

    @cache
    def search(name: int, used: frozenset) -> tuple[int, int]:
        if name == len(costs):
            return 0, 0
        outcomes = [search(name + 1, used & remaining_choices[name + 1])]
        for choice in costs[name].keys() - used:
            negated_size, total_cost = search(
                name + 1, (used | {choice}) & remaining_choices[name + 1]
            )
            outcomes.append((negated_size - 1, total_cost + costs[name][choice]))
        return min(outcomes)

    negated_size, total_cost = search(0, frozenset())
    return -negated_size, total_cost


def random_costs(seed: int) -> list[dict[int, int]]:
    rng = random.Random(seed)
    choices = range(rng.randint(1, 7))
    return [
        {
            choice: rng.randint(0, 3)
            for choice in rng.choices(choices, k=rng.randint(1, 4))
        }
        for _ in range(rng.randint(1, 7))
    ]


def assert_optimal_assignment(costs: list[dict], matches: list[tuple]) -> None:
    assert len(dict(matches)) == len({choice for _, choice in matches}) == len(matches)
    assert (
        len(matches),
        sum(costs[n][choice] for n, choice in matches),
    ) == brute_force_assignment(costs)


def test_single_cluster_matching_is_optimal():
    for costs in map(random_costs, range(1_500)):
        assert_optimal_assignment(
            costs, list(assignment.solve_min_cost_matching(costs).items())
        )


def test_cluster_merging_reaches_global_optimum(spark, monkeypatch):
    monkeypatch.setattr(assignment, "HEAT_SIZE", 5)
    skewed_costs = [
        {0: 1 + name % 3} | ({1: 3} if name == 40 else {}) for name in range(60)
    ]
    problems = [*map(random_costs, range(150)), skewed_costs]
    candidates = [
        (problem_id, name, *candidate)
        for problem_id, costs in enumerate(problems)
        for name, name_costs in enumerate(costs)
        for candidate in name_costs.items()
    ]
    candidates_df = create_literal_df(
        spark, candidates, "problem int, name int, choice int, cost int"
    )
    matches = collect_rows(
        assignment.solve_min_cost_assignment(candidates_df, ["problem"])
    )
    assert set(matches) <= set(candidates)
    for problem_id, costs in enumerate(problems):
        assert_optimal_assignment(
            costs, [row[1:3] for row in matches if row[0] == problem_id]
        )


def test_fuzzy_matching_finds_all_pairs_within_three_edits(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("abé", k=length)) for length in range(40)}

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(1, 4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "x"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    variants = {apply_random_edits(text) for text in sorted(texts) for _ in range(4)}
    pairs = (
        (left, right, edit_distance(left, right))
        for left in texts
        for right in variants
    )
    dfs = (
        create_literal_df(spark, zip(values), "text string")
        for values in (texts, variants)
    )
    assert_rows_equal(
        find_fuzzy_matches(*dfs, 3), [pair for pair in pairs if pair[2] <= 3]
    )


def test_resolves_conflicts_and_excludes_already_reported_countries(spark, tables):
    names_by_version = {
        "1": [
            "Marlandi",
            "Marl",
            "MARLAND ",
            "Old Torvia",
            "Torvja",
            "Quzzleworth",
            " ",
            None,
        ],
        "2": ["Marlandi", "Marlandi", "Marland", "Torvja"],
    }
    aliases = {"Old Torvia": "New Torvia", "New Torvia": "Torvia"}
    data_dir = tables(
        observations=[
            make_observation(version=v, entity=n, value=None)
            for v in names_by_version
            for n in names_by_version[v]
        ],
        aliases=[
            {"raw_name": old, "standard_name": new} for old, new in aliases.items()
        ],
        entities=[{"country": name} for name in ("Marland", "Marlandiana", "Torvia")],
    )
    assert_rows_equal(
        jobs.assign_unknown_names(spark, data_dir).drop("provider"),
        [
            ("1", "MARLAND ", 1, "Marland", 0, 2, 3),
            ("1", "Marlandi", 2, "Marlandiana", 3, 2, 3),
            ("1", "Marl", 1, None, None, 2, 3),
            ("1", "Torvja", 0, None, None, 2, 3),
            ("1", "Quzzleworth", 0, None, None, 2, 3),
            ("2", "Marlandi", 1, "Marlandiana", 3, 2, 4),
            ("2", "Torvja", 1, "Torvia", 1, 2, 4),
        ],
    )


def test_assignment_is_optimal_on_sample_feed(spark):
    data_dir = sample_dir("sf0.001")
    aliases = {
        row["raw_name"]: row["standard_name"]
        for row in read_table_rows(data_dir, "aliases")
    }
    countries = {row["country"] for row in read_table_rows(data_dir, "entities")}
    observations = duckdb.read_parquet(f"{data_dir}/observations.parquet").filter(
        "trim(entity, ' ') <> ''"
    )
    actual = defaultdict(dict)
    for row in jobs.assign_unknown_names(spark, data_dir).collect():
        actual[row.provider, row.version][row.entity] = row

    def resolve_alias(name: str) -> str | None:
        for _ in aliases:
            name = aliases.get(name, name)
        return name if aliases.get(name, name) == name else None

    @cache
    def distance(*names: str) -> int:
        return edit_distance(*(name.strip(" ").lower() for name in names))

    for *edition, names in observations.aggregate(
        "provider, version, list(DISTINCT entity)"
    ).fetchall():
        rows, available = actual[tuple(edition)], countries.difference(
            names, map(resolve_alias, names)
        )
        assert rows.keys() == set(names).difference(aliases, countries)
        costs = [
            {c: distance(name, c) for c in available if distance(name, c) <= 3}
            for name in rows
        ]
        assert_optimal_assignment(
            costs,
            [(n, row.country) for n, row in enumerate(rows.values()) if row.country],
        )
        for name_costs, row in zip(costs, rows.values()):
            assert (row.candidates, row.distance) == (
                len(name_costs),
                name_costs.get(row.country),
            )
            assert (
                row.edition_assigned,
                row.edition_distance,
            ) == brute_force_assignment(costs)
    assert any(row.country for rows in actual.values() for row in rows.values())
