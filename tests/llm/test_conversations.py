"""Tests for conversation structure repair. All chat turns are synthetic."""

import random
import re
from itertools import product

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import random_text
from tests.support import assert_rows_equal
from yearweave.llm import conversations, edit_lattice
from yearweave.llm.conversations import repair_conversations, transcript_digests
from yearweave.workspace import create_literal_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_malformed_turns(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "agent", "tool", "", None]
    texts = [None, "", " \t\n", "Again.", "Again.", "Why? \r\n", "é…"]

    def make_turn(index: int) -> tuple:
        text = rng.choice([*texts, *[f"Turn {index}!"] * 12, f"Turn {index}. And"])
        return rng.choice([None, index // 2, *[2 * index] * 8]), rng.choice(roles), text

    return list(map(make_turn, range(size)))


def assert_matches_brute_force(spark, turns_by_id: dict) -> None:
    rows = [
        (conv_id, *turn) for conv_id, turns in turns_by_id.items() for turn in turns
    ]
    random.Random(0).shuffle(rows)
    result = repair_conversations(create_literal_df(spark, rows, TURNS_SCHEMA))
    expected = {
        conv_id: brute_force.repaired_conversation(t)
        for conv_id, t in turns_by_id.items()
    }
    assert_rows_equal(
        result.report, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    expected_turns = {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    assert_rows_equal(
        result.turns.select("conv_id", "turn", "role", "text"),
        [
            (conv_id, n, *turn)
            for conv_id, turns in expected_turns.items()
            for n, turn in enumerate(turns)
        ],
    )
    transcripts = {
        conv_id: "\n".join(map(":".join, turns))
        for conv_id, turns in expected_turns.items()
    }
    digests = [
        (conv_id, brute_force.sha256(text)) for conv_id, text in transcripts.items()
    ]
    assert_rows_equal(transcript_digests(result.turns), digests)


def test_lattice_search_matches_exhaustive_search():
    insertions = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]

    def candidate_edits(
        role_initial: str, must_delete: bool, is_truncated: bool
    ) -> list[tuple]:
        keep_or_relabel = [
            (is_truncated, "K", role_initial),
            *((2 + is_truncated, "R", r) for r in "ua"),
        ]
        return [(3, "D", ""), *([] if must_delete else keep_or_relabel)]

    def combine_edits(edits: tuple) -> tuple:
        costs, edit_codes, roles = zip(*edits, strict=True)
        return sum(costs), "".join(edit_codes), "".join(roles)

    turn_types = [*product("sua?", [False], [False, True]), ("u", True, False)]
    three_turn_cases = random.Random(0).sample(list(product(turn_types, repeat=3)), 40)
    for turns in [
        *product(turn_types),
        *product(turn_types, repeat=2),
        *three_turn_cases,
    ]:
        choices = [
            insertions,
            *(
                options
                for turn in turns
                for options in (candidate_edits(*turn), insertions)
            ),
        ]
        best = min(
            r
            for r in map(combine_edits, product(*choices))
            if re.fullmatch("(s?(ua)+)?", r[2])
        )
        layers = [
            *(edit_lattice.turn_layer(*turn) for turn in turns),
            edit_lattice.closing_layer(),
        ]
        (path,) = edit_lattice.cheapest_segment_paths(
            layers, is_first=True, is_last=True
        )
        assert (path.cost, re.sub("[ua,]", "", path.label)) == best[:2]


def test_repairs_known_example_and_preserves_extra_columns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi, and"),
        (1, 1, "user", "Hi, and"),
        (1, 2, "tool", "Hello."),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Bye!"),
    ]
    extra_columns = ["segment", "rest", "conversation", "a.b `c`"]
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA).select(
        "*",
        *(F.lit(name).alias(name) for name in (*extra_columns, "Edit")),
        F.create_map(F.lit(1), F.lit(2)).alias("tags"),
    )
    result = repair_conversations(turns_df)
    assert_rows_equal(result.report, [(1, 2, 1, 1, 1, 3, 11, "KKDRDKI")])
    assert_rows_equal(
        result.turns.drop("tags"),
        [
            (1, 0, "system", "Be brief.", 0, "K", None, *extra_columns),
            (1, 1, "user", "Hi, and", 1, "K", "truncated", *extra_columns),
            (1, 2, "assistant", "Hello.", 2, "R", None, *extra_columns),
            (1, 3, "user", "Bye!", 6, "K", None, *extra_columns),
            (1, 4, "assistant", "", None, "I", None, *[None] * len(extra_columns)),
        ],
    )


def test_cost_ties_break_on_lexicographically_smallest_audit(spark):
    # Deleting the truncated turn costs 3 + 0 + 2. Keeping it (KRKI) costs 1 + 2 + 0 + 2.
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate(["Hi, and", "Hello.", "Bye!"])
    ]
    report_df = repair_conversations(
        create_literal_df(spark, rows, TURNS_SCHEMA)
    ).report
    assert_rows_equal(report_df.select("cost", "audit"), [(5, "DKR")])


def test_handles_nulls_ties_duplicate_rows_and_long_text(spark):
    turns_by_id = {
        seed: generate_malformed_turns(seed, 1 + seed % 14) for seed in range(300)
    }
    turns_by_id |= {
        None: generate_malformed_turns(-1, 6),
        300: [(None, None, None)] * 2,
    }
    long_text_turns = [(0, "user", random_text(0, 400_000)), (1, "user", "?")]
    assert_matches_brute_force(spark, turns_by_id | {301: long_text_turns})


def test_segmenting_long_conversations_does_not_change_result(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(conversations, "SEGMENT_LOAD", 13_000)
    monkeypatch.setattr(conversations, "SEGMENTS_PER_GROUP", 4)
    turns_by_id = {
        seed: generate_malformed_turns(seed, 1 + 2 * seed) for seed in range(25)
    }
    turns_by_id[None] = [
        *generate_malformed_turns(-1, 120),
        (7, "user", random_text(0, 9_000)),
    ]
    assert_matches_brute_force(spark, turns_by_id | {99: [(1, "user", "Again.")] * 30})


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, {})
