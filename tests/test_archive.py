"""Test the release archive jobs against a pure Python reference implementation."""

import json
import re
from collections import defaultdict
from functools import cached_property
from itertools import pairwise, zip_longest

import pytest

from tests.brute_force import parse_csv
from tests.support import INF, assert_rows_equal, read_table_rows
from yearweave.plans.archive import jobs
from yearweave.sources.store import Store

DECIMAL_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def is_number(value) -> bool:
    return type(value) in (int, float)


class ArchivedRelease:
    """Reference parser for one row of the release archive."""

    def __init__(self, row: dict):
        self.id = row["release_id"]
        self.dataset = row["dataset"]
        self.json_text = row["data_json"]
        self.order = (row["dataset"], row["version"], row["release_id"])
        header_line, *self.lines = [
            line for line in re.split("\r?\n", row["data_csv"]) if line
        ] or [""]
        self.header = (parse_csv(header_line) or [[]])[0]
        self.codebook = (parse_csv(row["codebook_csv"] or "") or [])[1:]
        self.documented = [entry[0] for entry in self.codebook]
        self.records = list(filter(None, map(self.fields, self.lines)))

    def fields(self, line: str) -> list[str] | None:
        parsed = parse_csv(line)
        return parsed[0] if parsed and len(parsed[0]) == len(self.header) else None

    def status(self, line: str) -> str:
        if not (fields := self.fields(line)):
            return "bad_shape"
        if not re.fullmatch("-?[0-9]{1,5}", "".join(fields[1:2])):
            return "bad_year"
        is_numeric = all(
            field in ("", "NaN") or DECIMAL_PATTERN.fullmatch(field)
            for field in fields[3:]
        )
        return "ok" if is_numeric else "bad_number"

    @cached_property
    def document(self) -> dict | None:
        try:
            parsed = json.loads(self.json_text or "")
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None

    def has_sound_json(self) -> bool:
        return self.document is not None and all(
            isinstance(entry, dict)
            and isinstance(entry.get("iso_code"), str | None)
            and isinstance(entry.get("data"), list)
            and all(
                isinstance(record, dict)
                and type(record.get("year")) is int
                and all(value is None or is_number(value) for value in record.values())
                for record in entry["data"]
            )
            for entry in self.document.values()
        )

    def csv_cells(self) -> dict:
        first_by_key = {}
        for country, *rest in self.records:
            if rest and re.fullmatch("-?[0-9]+", rest[0]):
                first_by_key.setdefault((country, int(rest[0])), rest[2:])
        return {
            (*key, name): float(field)
            for key, fields in first_by_key.items()
            for name, field in dict(
                reversed(list(zip(self.header[3:], fields)))
            ).items()
            if DECIMAL_PATTERN.fullmatch(field)
        }

    def json_cells(self) -> dict:
        first_by_key = {}
        for country, entry in self.document.items():
            for record in entry.get("data", []) if isinstance(entry, dict) else []:
                if isinstance(record, dict):
                    year = record.get("year")
                    first_by_key.setdefault(
                        (country, year if type(year) is int else None), record
                    )
        return {
            (*key, name): value
            for key, record in first_by_key.items()
            for name, value in record.items()
            if name != "year" and is_number(value)
        }


@pytest.fixture
def exports(data_dir):
    return sorted(
        map(ArchivedRelease, read_table_rows(data_dir, "release_archive")),
        key=lambda export: export.order,
    )


@pytest.fixture
def successions(exports):
    return [(old, new) for old, new in pairwise(exports) if old.dataset == new.dataset]


def test_parses_csv_and_quarantines_malformed_lines(spark, data_dir, exports, tmp_path):
    expected, quarantined = [], []
    for export in exports:
        for line_no, line in enumerate(export.lines, start=1):
            status = export.status(line)
            if status == "ok":
                country, year, *rest = export.fields(line)
                cells = [
                    None if field in ("", "NaN") else float(field) for field in rest[1:]
                ]
                iso_code = "".join(rest[:1]) or None
                expected.append(
                    (
                        export.id,
                        line_no,
                        status,
                        country or None,
                        int(year),
                        iso_code,
                        cells,
                    )
                )
            else:
                expected.append((export.id, line_no, status, None, None, None, None))
                quarantined.append((export.id, line_no, status, line))
    assert_rows_equal(jobs.read_archived_csv(spark, data_dir, str(tmp_path)), expected)
    assert_rows_equal(Store(spark, str(tmp_path)).read("csv_quarantine"), quarantined)


def test_preserves_line_numbers_in_long_csv(spark, tables):
    lines = [f"A,{year},,{year}.5" for year in range(1, 1_501)]
    release = {
        "release_id": 1,
        "data_csv": "\n".join(["country,year,iso_code,x", *lines]),
    }
    expected = [
        (1, year, "ok", "A", year, None, [year + 0.5]) for year in range(1, 1_501)
    ]
    assert_rows_equal(
        jobs.read_archived_csv(spark, tables(release_archive=[release])), expected
    )


def test_flattens_json_and_quarantines_malformed_documents(
    spark, data_dir, exports, tmp_path
):
    expected = [
        (
            export.id,
            country,
            entry.get("iso_code"),
            record_no,
            record["year"],
            name,
            float(value),
        )
        for export in filter(ArchivedRelease.has_sound_json, exports)
        for country, entry in export.document.items()
        for record_no, record in enumerate(entry["data"], start=1)
        for name, value in record.items()
        if name != "year" and value is not None
    ]
    assert_rows_equal(jobs.read_archived_json(spark, data_dir, str(tmp_path)), expected)
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("json_quarantine").select("release_id"),
        [(export.id,) for export in exports if not export.has_sound_json()],
    )


def test_duplicate_json_keys_merge_countries_and_keep_first_field(spark, tables):
    first_entry = '{"data": [{"year": 1, "x": 1.5, "x": 9, "Infinity": 1e999}]}'
    json_text = f'{{"A": {first_entry}, "A": {{"data": [{{"year": 2, "x": 2}}, {{"year": 1, "x": 7}}]}}}}'
    csv_text = "country,year,iso_code,x\nA,1,,1.500\nA,2,,2.000"
    data_dir = tables(
        release_archive=[
            {"release_id": 1, "data_csv": csv_text, "data_json": json_text}
        ]
    )
    cells_df = jobs.read_archived_json(spark, data_dir).select(
        "record_no", "indicator", "value"
    )
    assert_rows_equal(
        cells_df, [(1, "x", 1.5), (1, "Infinity", INF), (2, "x", 2.0), (3, "x", 7.0)]
    )
    assert_rows_equal(
        jobs.check_formats_agree(spark, data_dir), [(1, "differ", 0, 1, 0)]
    )


def test_reads_json_larger_than_variant_size_limit(spark, tables):
    entry = json.dumps({"iso_code": "x" * 2**17, "data": [{"year": 2000, "co2": 1.5}]})
    json_text = "{" + ",".join(f'"place {i}": {entry}' for i in range(1_040)) + "}"
    assert len(json_text) > 128 * 2**20
    data_dir = tables(release_archive=[{"release_id": 1, "data_json": json_text}])
    assert_rows_equal(
        jobs.read_archived_json(spark, data_dir).select("value"), [(1.5,)] * 1_040
    )


def test_reads_all_codebook_entries(spark, data_dir, exports):
    expected = [
        (export.id, position, *[*entry, "", "", ""][:4])
        for export in exports
        for position, entry in enumerate(export.codebook, start=1)
    ]
    assert_rows_equal(jobs.read_archived_codebooks(spark, data_dir), expected)


def test_runs_all_five_checks_on_each_release(spark, data_dir, exports):
    expected = []
    for export in exports:
        countries = {record[0].lower() for record in export.records}
        violation_counts = {
            "documented": sum(name not in export.documented for name in export.header),
            "no_whitespace": sum(any(map(str.isspace, name)) for name in export.header),
            "lower_case": sum(name != name.lower() for name in export.header),
            "no_empty_rows": sum(
                set(record[3:]) <= {"", "NaN"} for record in export.records
            ),
            "no_deprecated_names": len(countries & {"burma", "macedonia", "swaziland"}),
        }
        expected += [
            (export.id, check, count, not count)
            for check, count in violation_counts.items()
        ]
    assert_rows_equal(jobs.validate_archive(spark, data_dir), expected)


def test_lists_column_or_row_for_each_violation(spark, data_dir, exports):
    expected = []
    for export in exports:
        for position, name in enumerate(export.header, start=1):
            violation_flags = {
                "documented": name not in export.documented,
                "no_whitespace": any(map(str.isspace, name)),
                "lower_case": name != name.lower(),
            }
            failed_checks = filter(violation_flags.get, violation_flags)
            expected += [
                (export.id, check, position, name, None) for check in failed_checks
            ]
        unseen_deprecated = {"burma", "macedonia", "swaziland"}
        for position, fields in enumerate(map(export.fields, export.lines), start=1):
            if fields and set(fields[3:]) <= {"", "NaN"}:
                expected.append(
                    (export.id, "no_empty_rows", position, *[*fields, None][:2])
                )
            if fields and fields[0].lower() in unseen_deprecated:
                unseen_deprecated.remove(fields[0].lower())
                expected.append(
                    (export.id, "no_deprecated_names", position, fields[0], None)
                )
    assert_rows_equal(jobs.list_release_offenders(spark, data_dir), expected)


def test_compares_codebook_and_data_columns_by_position(spark, data_dir, exports):
    expected = [
        (
            export.id,
            position,
            column,
            entry,
            None if column is None else column in export.documented,
        )
        for export in exports
        for position, (column, entry) in enumerate(
            zip_longest(export.header, export.documented), 1
        )
        if column != entry
    ]
    assert_rows_equal(jobs.check_codebook_order(spark, data_dir), expected)


def test_reconciles_csv_and_json_cells(spark, data_dir, exports):
    def compare_formats(export: ArchivedRelease) -> tuple:
        if export.document is None:
            return (
                "no_json" if export.json_text is None else "bad_json",
                None,
                None,
                None,
            )
        csv_cells = export.csv_cells()
        json_cells = export.json_cells()
        common_keys = csv_cells.keys() & json_cells.keys()
        n_mismatches = sum(
            abs(csv_cells[key] - json_cells[key]) > 0.00055 for key in common_keys
        )
        counts = (
            len(csv_cells) - len(common_keys),
            len(json_cells) - len(common_keys),
            n_mismatches,
        )
        return "differ" if any(counts) else "agree", *counts

    expected = [(export.id, *compare_formats(export)) for export in exports]
    assert_rows_equal(jobs.check_formats_agree(spark, data_dir), expected)


def test_changelog_lists_added_and_removed_names(spark, data_dir, successions):
    def get_names(export: ArchivedRelease) -> set:
        countries = {("country", record[0]) for record in export.records if record[0]}
        return countries | {("column", name) for name in export.header}

    expected = [
        (new.id, old.id, new.dataset, f"{kind}_{change}", name)
        for old, new in successions
        for change, present_in, absent_from in (
            ("added", new, old),
            ("removed", old, new),
        )
        for kind, name in get_names(present_in) - get_names(absent_from)
    ]
    assert_rows_equal(jobs.release_changelog(spark, data_dir), expected)


def test_counts_value_changes_per_column(spark, data_dir, successions):
    pairs_by_column = defaultdict(list)
    for old, new in successions:
        before, after = old.csv_cells(), new.csv_cells()
        for cell in before | after:
            pairs_by_column[new.id, cell[2]].append((before.get(cell), after.get(cell)))
    expected = []
    for key, pairs in pairs_by_column.items():
        n_added, n_removed = (values.count(None) for values in zip(*pairs))
        deltas = [abs(pair[1] - pair[0]) for pair in pairs if None not in pair]
        nonzero_deltas = list(filter(None, deltas))
        max_delta = max(nonzero_deltas, default=None)
        expected.append(
            (*key, n_added, n_removed, len(nonzero_deltas), deltas.count(0), max_delta)
        )
    assert_rows_equal(jobs.release_value_changes(spark, data_dir), expected)
