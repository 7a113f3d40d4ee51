"""Small synthetic input tables, with as much dirty data as their key constraints allow."""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import INF, NAN, make_observation
from yearweave.operators.formulas import PUBLISHED_FORMULAS
from yearweave.schema import FUEL_COLUMNS, LEADING_COLUMNS, MEASURES

COUNTRIES = [
    "World",
    "Arden",
    "arden",
    " Arden ",
    "Borin, Republic of",
    'Cael "Free State"',
    "#Dorn",
    "Line\nbreak",
    "Wind\r\nows\r",
    "back\\slash [x]",
    "Ås og Été",
    "ｚ wide",
    "🌍 Globe",
    "BURMA",
    "burma",
    "Lunar Macedonia",
    "",
    "Seam Fire",
    "Blowout",
    "Unlisted",
]
YEARS = [-5, *range(2005, 2023)]
GROUPS = [
    "North",
    "South",
    "Coast",
    "Isles",
    "Rich",
    "Poor",
    "Loop A",
    "Loop B",
    "Stray",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables. Each seed gives different combinations of the same edge cases."""
    rng = Random(seed)
    return {
        "panel": _panel(rng),
        "observations": _observations(rng),
        "denominators": _denominators(rng),
        "entities": _entities(),
        "aliases": _aliases(),
        "country_groups": _country_groups(),
        "memberships": _memberships(rng),
        "formulas": _formulas(),
        "column_meta": _column_meta(rng),
        "lineage": _lineage(rng),
        "catalog_index": _catalog_index(rng),
        "release_archive": _release_archive(rng),
    }


def _rows_to_dicts(column_names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_number(rng: Random, scale: float = 1.0) -> float | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, None, NAN, 0.0, -0.0, -1.5 * scale, 2 * scale, 4000 * scale]
        )
    return rng.uniform(1, 3) * scale


def _random_population(rng: Random) -> int | None:
    return rng.choice([None, 0, -3, 10**6, *(rng.randrange(10**9) for _ in range(12))])


def _panel(rng: Random) -> list[dict]:
    rows = []
    for country in COUNTRIES:
        for year in rng.sample(YEARS, rng.choice([1, 12, 17, 19])):
            row = {
                "country": country,
                "year": year,
                "iso_code": rng.choice([None, "", "A,B"]),
            }
            if rng.random() < 0.95:
                row["population"] = _random_population(rng)
            if rng.random() < 0.9:
                row |= {name: _random_number(rng) for name in MEASURES} | {
                    "gdp": _random_number(rng, 1e13)
                }
            if rng.random() < 0.1:
                row |= dict.fromkeys(FUEL_COLUMNS) | {"coal_co2": row.get("co2")}
            rows.append(row)
    rows.append(
        {
            "country": "World",
            "year": 1990,
            "co2": 5.0,
            "methane": INF,
            "total_ghg": -INF,
        }
    )
    rows.append({"country": "Silent", "year": 2000, "co2": NAN})
    rng.shuffle(rows)
    return rows


def _observations(rng: Random) -> list[dict]:
    entity_names = ["World"] * 6 + COUNTRIES[1:6] + ["ARDEN", "Old Arden", "Ardn"]
    entity_names += ["", "  ", "\t", None]
    base_time = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        make_observation(
            obs_id=obs_id,
            provider=rng.choice(
                ["carbon_ledger", "power_almanac", "fuel_bureau", "", "é/=%"]
            ),
            version=rng.choice(["2022-10-18", "2023-11-07", "10", "9", ""]),
            entity=rng.choice(entity_names),
            year=rng.choice(
                [2020, 2021, 2022, 2023] * 4 + [-10001, -10000, 2100, 2101, None]
            ),
            measure=rng.choice(
                ["co2", "primary_energy_consumption"] * 3 + ["CO2", "gdp"]
            ),
            unit=rng.choice(["MtC", "MtCO2", "TWh", "TWh", "mtc", "", None]),
            value=rng.choice([_random_number(rng)] * 6 + [2.0, 2.0, INF, -INF]),
            sent_at=base_time
            + timedelta(
                minutes=30 * rng.randint(-60, 60), microseconds=rng.randint(0, 1)
            ),
        )
        for obs_id in rng.sample(range(-2_000, 2_000), 1_500)
    ]
    return _with_duplicates(rng, rows)


def _denominators(rng: Random) -> list[dict]:
    rows = [
        (country, year, _random_population(rng), _random_number(rng, 1e9))
        for country in COUNTRIES[:-3]
        for year in rng.sample([-10000, *YEARS, 2100], 7)
    ]
    return _with_duplicates(rng, _rows_to_dicts("country year population gdp", rows))


def _entities() -> list[dict]:
    overrides = {
        "World": ("group", "Arden"),
        "burma": ("Leaf", None),
        "Seam Fire": ("leaf", "Arden"),
        "Blowout": ("leaf", "Arden"),
        "#Dorn": ("leaf", "Seam Fire"),
        "BURMA": ("leaf", "World"),
        "arden": ("leaf", "arden"),
        "ｚ wide": ("leaf", "No Data"),
    }
    names = [*COUNTRIES[:-1], "No Data", "Silent"]
    rows = [
        (name, name[1:4] or None, *overrides.get(name, ("leaf", None)))
        for name in names
    ]
    return _rows_to_dicts("country iso_code kind fold_into", rows)


def _aliases() -> list[dict]:
    rename_chain = [f"Old {step}" for step in range(5)] + ["Old Arden"]
    rows = [
        *((old, new, "renamed") for old, new in zip(rename_chain, rename_chain[1:])),
        ("Old Arden", "ARDEN", "renamed"),
        ("OLD ARDEN", "Nowhere", "renamed"),
        ("ARDEN", "Arden", "spelling"),
        (" Arden ", "Arden", None),
        ("arden", "arden", "spelling"),
        ("Arden\t", "World", "spelling"),
        ("Burma", "Ping", "renamed"),
        ("Ping", "Pong", "renamed"),
        ("Pong", "Ping", "spelling"),
    ]
    return _rows_to_dicts("raw_name standard_name reason", rows)


def _country_groups() -> list[dict]:
    rows = [
        ("North", "continent"),
        ("South", "continent", "Absent"),
        ("Coast", "subregion", "North"),
        ("Isles", "subregion", "Coast", None, ["Arden"]),
        ("Rich", "income", "Rich"),
        ("Poor", "income", "North less two"),
        ("Loop A", "bloc", "Loop B"),
        ("Loop B", "bloc", "Loop A"),
        ("Nobody", "bloc"),
        (
            "North less two",
            "exclusion",
            "South",
            "North",
            ["Arden", None, "Blowout", "Absent"],
        ),
        ("All of South", "exclusion", None, "South", None),
        ("From a stray", "bloc", None, "Stray", []),
    ]
    return _rows_to_dicts("group_name kind parent_group base_group excluded", rows)


def _memberships(rng: Random) -> list[dict]:
    rows = [
        (group, country) for group in GROUPS for country in rng.sample(COUNTRIES, 6)
    ]
    return _with_duplicates(
        rng, _rows_to_dicts("group_name country", [("North", "Arden"), *rows])
    )


def _formulas() -> list[dict]:
    return _rows_to_dicts(
        "column_name operation operands factor", list(PUBLISHED_FORMULAS.values())
    )


def _column_meta(rng: Random) -> list[dict]:
    texts = [
        None,
        "",
        " plain [kept] ",
        "a [b](#dod:x) c [d](#dod:y) e (f) g",
        'open [link](#dod:x\nclosed) "quoted", [z](#dod:\r(#dod:z) end\r\n',
        "(#DOD:no) [CO₂] \\",
    ]

    def random_origin() -> dict | None:
        field_choices = {
            "producer": ["Lab", "Lab", "Büro", "", None],
            "title": ["Ledger", "", None],
            "title_snapshot": ["Snap", None],
            "attribution": [None, None, "", "Lab (2020)"],
            "date_published": ["2021-03-04", "1999", "-", "soon", None],
            "url_main": [None, "", "example.org"],
        }
        if rng.random() < 0.1:
            return None
        return {field: rng.choice(values) for field, values in field_choices.items()}

    origin_pool = [random_origin() for _ in range(25)]
    edge_case_names = [
        "Zed",
        "a b",
        "no\xa0break",
        "tab\t",
        "Été",
        "m³.2",
        "",
        "🌍",
        "ｚ",
    ]
    columns = [("panel", name) for name in (*LEADING_COLUMNS, *MEASURES)]
    columns += [("Panel", name) for name in (*edge_case_names, *LEADING_COLUMNS)]
    columns += [("partial", name) for name in ("year", "Country", *edge_case_names)]
    return [
        {"column_id": column_id, "dataset": dataset, "column_name": name}
        | {field: rng.choice(texts) for field in ("title", "description_short", "unit")}
        | {
            field: rng.choice([None] * 4 + texts)
            for field in ("title_public", "description")
        }
        | {
            "origins": rng.choice(
                [None, *(rng.choices(origin_pool, k=k) for k in (0, 1, 3, 9))]
            )
        }
        for column_id, (dataset, name) in enumerate(columns)
    ]


def _lineage(rng: Random) -> list[dict]:
    ids = rng.sample(range(55), 55)
    rows = [
        (ids[index], operand, rng.choice(ids[max(index - 9, 0) : index]))
        for index in range(12, 55)
        for operand in rng.sample([-1, 1, 2, 10], rng.randint(1, 2))
    ]
    rows += [(ids[52], 3, ids[52]), (ids[44], 3, ids[45]), (ids[45], 3, ids[44])]
    return _with_duplicates(rng, _rows_to_dicts("column_id operand input_id", rows))


def _catalog_index(rng: Random) -> list[dict]:
    rows = [
        (
            f"{rng.choice('aZ🌍ｚ')}/{number}",
            rng.choice(["local", "remote", "remote", "Local"]),
            rng.choice(["external", "External"]),
            rng.choice(["emissions", ""]),
            rng.choice(["panel", "panel", "panel", "a", "b", "c"]),
            rng.choice([None, "", "2023-01-01", "2024-01-01", "latest", "Latest"]),
        )
        for number in range(60)
    ]
    rows.append(("always", "remote", "external", "emissions", "panel", None))
    return _with_duplicates(
        rng, _rows_to_dicts("path tier channel namespace dataset version", rows)
    )


def _release_archive(rng: Random) -> list[dict]:
    datasets = ["steel", "Steel", "a/b", "..", "_é %20 ", "x" * 300]
    return [
        {
            "release_id": release_id,
            "dataset": rng.choice(datasets),
            "version": rng.choice(["2020-01-01", "2021-01-01", "2022-01-01"]),
            "data_csv": _data_csv(rng),
            "codebook_csv": _codebook_csv(rng),
            "data_json": _data_json(rng),
        }
        for release_id in rng.sample(range(500), 120)
    ]


def _join_with_random_newlines(rng: Random, lines: list[str]) -> str:
    text = "".join(rng.choice(["\n", "\n", "\r\n", "\n\r\n"]) + line for line in lines)
    return rng.choice([text, text.lstrip("\r\n")]) + rng.choice(
        ["", "\n", "\r\n", "\r"]
    )


def _data_csv(rng: Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(
            ["", "\n\n", "country\nBurma\n", "country,year\nA,1", 'a"b,c\nd,e']
        )
    measure_names = rng.choices(
        ["gdp", "co2", "Co2", '"a,""b"""', "tab\t", "n\xa0b", "", "year"], k=3
    )
    countries = [
        "A",
        "A",
        '"A"',
        '"B, C"',
        " A",
        "",
        "BURMA",
        "burma",
        "Swaziland",
        "c\rr",
    ]
    malformed_fields = ['"open', 'in"side', '"A"after', "one,more"]
    years = ["2000"] * 6 + [
        "2001",
        '"2001"',
        "-5",
        "02000",
        "123456",
        "",
        "2000 ",
        "٢٠٠٠",
        "20.0",
    ]
    numbers = ["1.000", "2.500", '"-3"', ""] * 6 + [
        "NaN",
        "1e3",
        "1.",
        ".5",
        " 1",
        "nan",
        '"1,5"',
    ]
    records = [
        [
            rng.choice(countries * 3 + malformed_fields),
            rng.choice(years),
            rng.choice(["", "AAA"]),
        ]
        + rng.choices(numbers, k=rng.choice([3] * 12 + [2]))
        for _ in range(rng.choice([0, 1, 3, 8, 8, 8, 8, 20]))
    ]
    header = ["country", "year", "iso_code", *measure_names]
    return _join_with_random_newlines(
        rng, [",".join(fields) for fields in (header, *records)]
    )


def _codebook_csv(rng: Random) -> str | None:
    names = [
        "country",
        "year",
        "iso_code",
        *rng.sample(["gdp", '"co2"', '"a,""b"""', ""], 3),
    ]
    suffixes = [
        "",
        ",d",
        ', d \\,"","s\r\n"',
        ',"two\n\nlines, ""x""",u,s,extra',
        ",🌍,\r,",
    ]
    entries = [name + rng.choice(suffixes) for name in names[: rng.randint(2, 7)]]
    text = _join_with_random_newlines(rng, ["column,description,unit,source", *entries])
    return rng.choice([text] * 8 + [None, "", text + '"open', text + 'a"b"'])


def _data_json(rng: Random) -> str | None:
    def random_record() -> dict:
        names = rng.sample(
            ["gdp", "co2", "Co2", 'a,"b"', "tab\t", ""], rng.randint(0, 4)
        )
        values = [
            1,
            1.0005,
            1.0006,
            2.5,
            -3,
            0,
            None,
            1e300,
            0.1 + 0.2,
            12345678901234567890,
        ]
        return {"year": rng.choice([2000, 2001, -5])} | {
            n: rng.choice(values) for n in names
        }

    document = {
        country: rng.choice(
            [{}, {"iso_code": "AAA"}, {"iso_code": ""}, {"iso_code": None}]
        )
        | {"data": [random_record() for _ in range(rng.randint(0, 3))]}
        for country in rng.sample(["A", "B, C", " A", "", 'é"\\🌍'], rng.randint(0, 3))
    }
    invalid_entries = [
        5,
        None,
        {},
        {"data": {"year": 2000}},
        {"data": [None]},
        {"data": [{"co2": 1}]},
        {"data": [{"year": "2000", "co2": 1}]},
        {"data": [{"year": 2000.5, "co2": 1}]},
        {"data": [{"year": 2000, "co2": "1", "gdp": 1}]},
        {"data": [{"year": 2000, "co2": True}]},
        {"iso_code": 7, "data": []},
    ]
    if rng.random() < 0.3:
        document["BURMA"] = rng.choice(invalid_entries)
    text = json.dumps(document, indent=4, ensure_ascii=rng.random() < 0.5)
    malformed_texts = [
        None,
        "",
        text[:-1],
        text + " x",
        text + ",{}",
        f"[{text}]",
        "null",
        "{'A': 1}",
    ]
    return rng.choice([text] * 30 + malformed_texts)
