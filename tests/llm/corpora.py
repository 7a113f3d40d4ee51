"""Small synthetic corpora for the tests."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import sample_dir, read_table_rows
from yearweave.workspace import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and shuffled row order."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def make_benchmark(spark: SparkSession, items: Iterable[tuple]) -> DataFrame:
    """Create a benchmark DataFrame from (item_id, text) pairs."""
    return create_literal_df(spark, items, "item_id long, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by `doc_id`."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def sample_documents() -> list[dict]:
    """Return the rows of the sample corpus, ordered by `doc_id`."""
    return sorted(
        read_table_rows(sample_dir("sf0.01"), "documents"),
        key=lambda row: row["doc_id"],
    )


def sample_texts() -> list[str]:
    """Return the texts of the sample corpus, ordered by `doc_id`."""
    return [row["text"] for row in sample_documents()]


def tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghijklmnß", k=6)) for _ in range(n_words)
    )


def edge_case_texts(seed: int = 0) -> list[str | None]:
    """Generate null, blank, periodic, long, duplicate and partially overlapping texts."""
    rng = random.Random(seed)
    words = [
        "a",
        "b",
        "ab",
        "The",
        "the",
        "é",
        "日本",
        "🙂",
        "x\0y",
        "#1",
        "it's",
        "<|endoftext|>",
    ]
    separators = [" "] * 6 + ["\n"] * 3 + ["  ", "\t", "\r\n", "\n \n", "\v", " ", ", "]

    def make_passage(n_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    shared_passages = [make_passage(rng.randint(3, 60)) for _ in range(8)]

    def make_overlapping_text() -> str:
        parts = rng.choices(shared_passages, k=rng.randint(1, 4))
        return "".join(
            p[rng.randint(0, 9) :] + make_passage(rng.randint(0, 9)) for p in parts
        )

    fixed_cases = [
        None,
        "",
        " \n\t",
        "\n",
        "a",
        "a" * 700,
        "ab " * 300,
        "a\nb\n" * 40,
        "\0" * 150,
        None,
    ]
    return [
        *fixed_cases,
        *(make_overlapping_text() for _ in range(60)),
        *[shared_passages[0]] * 35,
        make_passage(20_000),
    ]
