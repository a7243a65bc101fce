"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = (
    "th",
    "er",
    "on",
    "añ",
    "re",
    "He",
    "in",
    "ed",
    "öl",
    "st",
    "Qu",
    "日",
    "É",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables, some of which contain multibyte characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> Rows:
    """Return exact and near duplicates, shared and periodic passages, nulls, blanks, and duplicate rows and IDs."""
    passage = generate_text(1, 90)
    original = generate_text(2, 300)
    return [
        (1, original),
        (2, original),
        (3, original.replace(" ", "\t \n", 40)),
        (-4, original[:700] + " changed " + original[720:]),
        *(
            (
                10 + i,
                f"{generate_text(10 + i, i)} {passage} {generate_text(50 + i, 30 - i)}",
            )
            for i in range(30)
        ),
        (50, f"{generate_text(3, 100)} between {generate_text(3, 100)}"),
        (51, "a" * 3000),
        (52, "x y z " * 400 + generate_text(4, 50)),
        (53, generate_text(5, 200)),
        (53, generate_text(5, 200)),
        (54, generate_text(6, 120)),
        (54, generate_text(7, 5) + " " + generate_text(6, 120)),
        (55, None),
        (56, ""),
        (57, " \t\n\v\f\r "),
        (58, "short"),
        (59, "short"),
        (60, "nul\x00 no break \U0001f600 " + generate_text(8, 30)),
        (2**40, generate_text(9, 12_000)),
        (None, generate_text(9, 150)),
        (None, generate_text(100, 80)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with internal columns, plus one for each of ``names``."""
    conflicting_names = dict.fromkeys(
        ("row_id", "row_hash", "bucket", "start", "_0", "odd.name", *names)
    )
    return documents.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in conflicting_names)
    )


def read_document_rows(data_dir: str) -> Rows:
    """Read (doc_id, text) rows from the documents table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)
