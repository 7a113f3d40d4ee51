"""Repair conversations with the minimum-cost edits that make user and assistant turns alternate.

Turns are grouped into segments of bounded size, and most conversations fit in one segment. The
search uses only a segment's shape: for each turn, the initial of its role followed by the initial
of its fault. For a segment of a longer conversation, it finds the cheapest path between every pair
of possible start and end states. These paths (the `passages` column) form the layers of a coarser
lattice, which is solved recursively, so no task needs a whole conversation and the result is the
same as that of a single search.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from yearweave.functions.columns import column
from yearweave.llm import blocks, edit_lattice
from yearweave.llm.corpus import WHITESPACE, let, stored
from yearweave.llm.edit_lattice import Edge
from yearweave.operators.balance import lookup
from yearweave.operators.ordering import with_running_sum

# A turn's load is its text size in bytes plus a fixed overhead, capping a segment at 1,024 turns.
SEGMENT_LOAD, _TURN_LOAD = 4 * 2**20, 4 * 2**10

# Number of segments that are combined into one segment of the coarser lattice.
SEGMENTS_PER_GROUP = 1_024

FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_KEY = ["conversation", "segment"]
_SEGMENT_PATHS_TYPE = pa.list_(
    pa.struct(
        {"source": "string", "label": "string", "target": "string", "cost": "int64"}
    )
)


class RepairResult(NamedTuple):
    """The result of `repair_conversations`."""

    turns: DataFrame
    """The repaired rows, with `turn` renumbered from 0, plus `old_turn`, `edit` and `fault`."""
    report: DataFrame
    """Per `conv_id`: `gaps`, a count of each fault, `illegal` transitions, `cost` and `audit`."""


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    Input rows have `conv_id`, `turn`, `role` and `text`. Roles are matched by their initial. A
    turn's fault is the first that applies: `blank`, `duplicate` of an earlier role and text, or
    `truncated` if it does not end in `.`, `!` or `?`. Keeping a turn costs 0, changing its role 2,
    inserting an empty turn 2 and deleting a turn 3. Blank and duplicate turns are always deleted,
    and retaining a truncated turn costs 1 extra. `audit` holds the initials of the minimum-cost
    edits (Keep, Rerole, Insert, Delete), with ties broken lexicographically. All turns of a
    conversation may be deleted.

    Turns are ordered by `turn` (nulls first), then by role and text, so a repeated row is a
    duplicate. A null text is blank, a null role is invalid, and rows with a null id form one
    conversation. `gaps` counts the missing numbers between the minimum and maximum turn. Texts and
    conversations of any length are processed in full. Other columns pass through, unless an output
    column has the same name, and are null in inserted turns. Empty input produces empty results.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        F.struct(*map(column, turns.drop("text").columns)).alias("rest"),
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    conv_stats = stored(
        rows.groupBy("conversation").agg(
            F.zeroifnull(gaps).alias("gaps"),
            (_segment_index(F.sum(_turn_load())) + 1).alias("n_segments"),
            F.count("*").alias("n_turns"),
        )
    )
    segments = _group_by_segment(_assign_segments(rows, conv_stats))
    find_paths = F.arrow_udf(_find_segment_paths, from_arrow_type(_SEGMENT_PATHS_TYPE))
    segments = stored(
        segments.withColumn("passages", find_paths("shape", *_is_first_and_last()))
    )

    solved = segments.where("n_segments = 1")
    solved = solved.withColumns(
        {"path": F.col("passages")[0], "turns_before": F.lit(0)}
    )
    if not (unsolved := segments.where("n_segments > 1")).isEmpty():
        solved = solved.unionByName(
            unsolved.join(_add_turn_offsets(_choose_paths(unsolved)), _SEGMENT_KEY)
        )
    return RepairResult(
        _apply_turn_edits(solved, turns.columns), _build_report(solved, conv_stats)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the `sha256` of each `conv_id`'s `role:text` lines, hashing them incrementally."""
    line = F.concat_ws(":", "role", "text").cast("binary").alias("line")
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    schema = turns.select("conv_id", F.lit("").alias("sha256")).schema
    return sorted_turns.select("conv_id", line).mapInArrow(_hash_transcripts, schema)


def _turn_load() -> Column:
    return F.least(
        F.octet_length("text").cast("long") + _TURN_LOAD, F.lit(SEGMENT_LOAD)
    )


def _segment_index(cumulative_load: Column) -> Column:
    return F.call_function("div", cumulative_load - 1, F.lit(SEGMENT_LOAD))


def _is_first_and_last() -> tuple[Column, Column]:
    return F.col("segment") == 0, F.col("segment") == F.col("n_segments") - 1


def _assign_segments(rows: DataFrame, conv_stats: DataFrame) -> DataFrame:
    """Add `segment`, `n_segments` and `seen` (an earlier segment has the same role and text)."""
    defaults = {"segment": F.lit(0), "n_segments": F.lit(1), "seen": F.lit(False)}
    if (long_convs := conv_stats.where("n_segments > 1").drop("gaps")).isEmpty():
        return rows.withColumns(defaults)
    long_convs = stored(long_convs)
    short_conv_rows = lookup(
        rows, long_convs, ["conversation"], "left_anti", counts="n_turns"
    )
    long_conv_rows = lookup(
        rows, long_convs, ["conversation"], "inner", counts="n_turns"
    )
    # Break ties by source partition id so that duplicate rows are spread across tasks.
    sort_keys = ["turn", "role", "text", "origin"]
    long_conv_rows = long_conv_rows.withColumn("origin", F.spark_partition_id())
    with_load = with_running_sum(
        long_conv_rows, "load", _turn_load(), sort_keys, ["conversation"]
    )
    content_hash = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256))
    segmented = stored(
        with_load.withColumns(
            {"segment": _segment_index(F.col("load")), "content": content_hash}
        )
    )

    dedup_key = ["conversation", "content"]
    first_seen = segmented.groupBy(*dedup_key).agg(
        F.min("segment").alias("first"), F.count("*").alias("n")
    )
    segmented = lookup(
        segmented, stored(first_seen.where("n > 1")), dedup_key, counts="n"
    )
    segmented = segmented.withColumn(
        "seen", F.col("segment") > F.coalesce("first", "segment")
    )
    return short_conv_rows.withColumns(defaults).unionByName(
        segmented.select(*rows.columns, *defaults)
    )


def _group_by_segment(rows: DataFrame) -> DataFrame:
    """Return one row per segment with its `shape` and sorted `turns`, each with a `fault`."""

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0)
        )

    def get_content(turn: Column) -> Column:
        return turn["key"].dropFields("turn")

    def add_faults(turns: Column, contents: Column) -> Column:
        def add_fault(turn: Column, index: Column) -> Column:
            text = turn["key"]["text"]
            conditions = (
                ~text.rlike(f"[^{WHITESPACE}]"),
                turn["seen"] | (F.array_position(contents, get_content(turn)) <= index),
                ~text.rlike(rf"[.!?][{WHITESPACE}]*+\z"),
            )
            return turn.withField("fault", F.coalesce(*map(F.when, conditions, FAULTS)))

        return F.transform(turns, add_fault)

    def encode_turn(turn: Column) -> Column:
        initial = F.left(turn["key"]["role"], F.lit(1))
        fault = F.coalesce(F.upper(F.left(turn["fault"], F.lit(1))), F.lit("-"))
        return F.concat(
            F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault
        )

    turn = F.struct(F.struct("turn", "role", "text").alias("key"), "seen", "rest")
    segments = rows.groupBy(*_SEGMENT_KEY, "n_segments").agg(
        F.collect_list(turn).alias("turns")
    )
    sorted_turns = let(
        F.array_sort("turns", compare),
        lambda turns: let(
            F.transform(turns, get_content),
            lambda contents: add_faults(turns, contents),
        ),
    )
    shape = F.array_join(F.transform("turns", encode_turn), "")
    return segments.withColumn("turns", sorted_turns).withColumn("shape", shape)


def _find_segment_paths(
    shapes: pa.Array, is_first: pa.Array, is_last: pa.Array
) -> pa.Array:
    """Find each segment's cheapest paths. Shapes often repeat, so each batch is deduplicated."""

    def find_paths(shape: str, first: bool, last: bool) -> list[tuple]:
        turns = list(zip(shape[::2], shape[1::2], strict=True))
        layer_by_turn = {
            (initial, fault): edit_lattice.turn_layer(
                initial, fault in "BD", fault == "T"
            )
            for initial, fault in set(turns)
        }
        layers = [layer_by_turn[turn] for turn in turns] + [
            edit_lattice.closing_layer()
        ] * last
        return [
            path[:4]
            for path in edit_lattice.cheapest_segment_paths(layers, first, last)
        ]

    keys = zip(shapes.tolist(), is_first.tolist(), is_last.tolist(), strict=True)
    code_by_key = {}
    codes = pa.array(
        [code_by_key.setdefault(key, len(code_by_key)) for key in keys], "int64"
    )
    return pa.array(
        [find_paths(*key) for key in code_by_key], _SEGMENT_PATHS_TYPE
    ).take(codes)


def _find_group_paths(
    groups: pa.Array, is_first: pa.Array, is_last: pa.Array
) -> pa.Array:
    """Find each segment group's cheapest paths. A label lists the chosen path index per segment."""

    def build_layer(paths: list[dict]) -> list[Edge]:
        return [Edge(**path, label=f"{index:02d},") for index, path in enumerate(paths)]

    group_paths = (
        edit_lattice.cheapest_segment_paths(
            list(map(build_layer, group.as_py())), first, last
        )
        for group, first, last in zip(
            groups, is_first.tolist(), is_last.tolist(), strict=True
        )
    )
    return pa.array(
        [[path[:4] for path in paths] for paths in group_paths], _SEGMENT_PATHS_TYPE
    )


def _choose_paths(segments: DataFrame) -> DataFrame:
    """Select the optimal repair's `path` through each segment of multi-segment conversations."""
    group_size = F.lit(SEGMENTS_PER_GROUP)
    unlabelled_paths = F.transform(
        "passages", lambda candidate: candidate.dropFields("label")
    )
    members = segments.select(
        "conversation",
        F.call_function("div", F.col("segment"), group_size).alias("segment"),
        (F.call_function("div", F.col("n_segments") - 1, group_size) + 1).alias(
            "n_segments"
        ),
        F.struct("segment", unlabelled_paths.alias("layer")).alias("member"),
    )
    layers = F.sort_array(F.collect_list("member"))["layer"].alias("layers")
    groups = members.groupBy(*_SEGMENT_KEY, "n_segments").agg(layers)
    find_paths = F.arrow_udf(_find_group_paths, from_arrow_type(_SEGMENT_PATHS_TYPE))
    groups = stored(
        groups.withColumn("passages", find_paths("layers", *_is_first_and_last()))
    )

    paths = groups.where("n_segments = 1").select(
        *_SEGMENT_KEY, F.col("passages")[0].alias("path")
    )
    if not (unsolved := groups.where("n_segments > 1")).isEmpty():
        paths = paths.union(_choose_paths(unsolved))
    choices = F.posexplode(F.regexp_extract_all("path.label", F.lit(r"\d+"), 0))
    chosen = paths.select(*_SEGMENT_KEY, choices.alias("index", "choice"))
    chosen = chosen.withColumn(
        "segment", F.col("segment") * group_size + F.col("index")
    )
    path = F.col("passages")[F.col("choice").cast("int")]
    return segments.join(chosen, _SEGMENT_KEY).select(*_SEGMENT_KEY, path.alias("path"))


def _add_turn_offsets(paths: DataFrame) -> DataFrame:
    """Add `turns_before`, the number of turns in all earlier segments after repair."""
    n_turns = F.regexp_count("path.label", F.lit("[IKR]"))
    with_totals = with_running_sum(
        stored(paths), "so_far", n_turns, ["segment"], ["conversation"]
    )
    return with_totals.select(
        *paths.columns, (F.col("so_far") - n_turns).alias("turns_before")
    )


def _apply_turn_edits(segments: DataFrame, columns: list[str]) -> DataFrame:
    def expand_edits(turn: Column, labels: Column) -> Column:
        def build_edit_struct(edit: Column) -> Column:
            return F.struct(
                edit.alias("edit"), F.when(~edit.startswith("I"), turn).alias("old")
            )

        return F.transform(
            F.regexp_extract_all(labels, F.lit("K|[IR]."), 0), build_edit_struct
        )

    edits = F.flatten(F.zip_with("turns", F.split("path.label", ","), expand_edits))
    rows = segments.select(
        "conversation", "turns_before", F.posexplode(edits).alias("index", "new")
    )
    edit = F.col("new.edit")
    old_turn = F.col("new.old")
    role = F.when(edit.endswith("u"), "user").when(edit.endswith("a"), "assistant")
    repaired_cols = {
        "conv_id": F.col("conversation.conv_id"),
        "turn": (F.col("turns_before") + F.col("index")).cast("long"),
        "role": role.otherwise(old_turn["key"]["role"]),
        "text": F.coalesce(old_turn["key"]["text"], F.lit("")),
        "old_turn": old_turn["key"]["turn"],
        "edit": F.left(edit, F.lit(1)),
        "fault": old_turn["fault"],
    }
    other_cols = {
        name: old_turn["rest"][name]
        for name in columns
        if name.lower() not in repaired_cols
    }
    return rows.select(
        *(value.alias(name) for name, value in (repaired_cols | other_cols).items())
    )


def _build_report(segments: DataFrame, conv_stats: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count("shape", F.lit(pattern)).cast("long")

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "shape", "path.label"))
    )
    conversations = segments.groupBy("conversation").agg(
        F.array_join(sorted_segments["shape"], "").alias("shape"),
        F.sum("path.cost").alias("cost"),
        F.translate(F.array_join(sorted_segments["label"], ""), "ua,", "").alias(
            "audit"
        ),
    )
    return conversations.join(conv_stats, "conversation").select(
        "conversation.conv_id",
        "gaps",
        *(count_matches(fault[0].upper()).alias(fault) for fault in FAULTS),
        (count_matches("..") - 1 - count_matches("[sa].(?=u)|u.(?=a)")).alias(
            "illegal"
        ),
        "cost",
        "audit",
    )


def _hash_transcripts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_types = set()

    def iter_lines() -> Iterator[tuple]:
        for batch in blocks.iter_releasing_memory(batches):
            id_types.add(batch["conv_id"].type)
            yield from zip(
                batch["conv_id"].tolist(), blocks.as_list(batch["line"]), strict=True
            )

    def hash_lines(lines: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(lines)[1])
        for _, line in lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    digests = (
        (conv_id, hash_lines(lines))
        for conv_id, lines in groupby(iter_lines(), itemgetter(0))
    )
    while chunk := list(islice(digests, 4_096)):
        ids, values = zip(*chunk, strict=True)
        yield pa.record_batch(
            {"conv_id": pa.array(ids, *id_types), "sha256": pa.array(values)}
        )
