"""Test column expressions against pure Python equivalents and handwritten cases."""

import json
import math
import struct
import sys
from random import Random

from pyspark.sql import functions as F

from tests.brute_force import parse_csv
from tests.support import INF, NAN, collect_rows
from yearweave.functions import csv_text, text
from yearweave.functions.numbers import format_fixed
from yearweave.workspace import create_literal_df


def evaluate(spark, expression, values, type_name="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"x {type_name}")
    return [row[0] for row in collect_rows(df.select(expression))]


def test_format_fixed_matches_printf_to_three_decimals(spark):
    rng = Random(0)
    ties = [
        integer + step / 2000 for integer in (0, 1, 99, 10**9) for step in range(2001)
    ]
    values = [
        math.nextafter(tie, towards) for tie in ties for towards in (-INF, tie, INF)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 22) for _ in range(5_000)]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    values += [
        -0.0,
        -0.0001,
        5e-324,
        9e18,
        2.0**63,
        1e23,
        sys.float_info.max,
        INF,
        -INF,
        NAN,
    ]
    expected = [None if math.isnan(value) else f"{value:.3f}" for value in values]
    assert evaluate(spark, format_fixed(F.col("x")), [*values, None], "double") == [
        *expected,
        None,
    ]


def test_strips_detail_links_in_greedy_and_non_greedy_modes(spark):
    cases = {
        "net [flux](#dod:flux) rate": ("net flux rate",) * 2,
        "a [b](#dod:x) c [d](#dod:y) e (f) g": ("a b g", "a b c d e (f) g"),
        "keep [this]": ("keep [this]",) * 2,
        "[open](#dod:x\nnext) [line]": ("open(#dod:x\nnext) line",) * 2,
        "[a](#dod:x\r) b": ("a b",) * 2,
    }
    stripped = F.array(
        *(text.strip_detail_links(F.col("x"), mode) for mode in (False, True))
    )
    assert list(map(tuple, evaluate(spark, stripped, cases))) == list(cases.values())


def test_whitespace_and_uppercase_checks_are_unicode_aware(spark):
    names = ["coal_co2", "a b", "a\t", "a\xa0b", "a ", "É", "é³.1"]
    flags = F.array(text.has_whitespace(F.col("x")), text.has_upper(F.col("x")))
    expected = [[any(map(str.isspace, name)), name != name.lower()] for name in names]
    assert evaluate(spark, flags, names) == expected


def test_csv_splitting_matches_reference_parser(spark):
    rng = Random(1)
    tokens = ["a", " ", ",", '"', '""', ',"', '",', "\n", "\r", "\r\n", "\\", "🌍"]
    # Synthetic fuzz input: random CSV, most of it malformed.
    samples = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(5_000)]
    records = F.transform(csv_text.csv_records(F.col("x")), csv_text.csv_fields)
    assert evaluate(spark, records, samples) == [
        parse_csv(sample) or [] for sample in samples
    ]


def test_long_csv_does_not_cause_stack_overflow(spark):
    long_csv = '"' + 'a""\n' * 200_000 + '"' + ",b" * 200_000 + "\nc" * 200_000
    records = csv_text.csv_records(F.col("x"))
    sizes = F.array(F.size(records), F.size(csv_text.csv_fields(records[0])))
    assert evaluate(spark, sizes, [long_csv]) == [[200_001, 200_001]]
