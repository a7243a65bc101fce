"""End-to-end tests for the CLI commands, with Parquet input and output."""

import pytest
from pyspark.errors import AnalysisException

from pinglake.llm.cli import COMMANDS, main
from tests.llm.corpora import create_documents_df, generate_text, assert_rows_equal

ROWS = [
    (1, "one two three four"),
    (2, "zero one two three"),
    (3, None),
    (4, generate_text(1, 60)),
]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("commands") / "documents")
    create_documents_df(spark, ROWS).write.parquet(path)
    return path


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "TABLE" in capsys.readouterr().out


def test_passes_options_to_operator(spark, documents, tmp_path):
    main(
        [
            "remove-seen-windows",
            "--documents",
            documents,
            "--length",
            "3",
            "--output",
            f"{tmp_path}/kept",
        ]
    )
    deduplicated = spark.read.parquet(f"{tmp_path}/kept").select("doc_id", "kept_text")
    assert_rows_equal(deduplicated, [ROWS[0], (2, "zero"), (3, ""), ROWS[3]])


def test_encode_decode_round_trip(spark, documents, tmp_path):
    main(["encode", "--documents", documents, "--output", f"{tmp_path}/ids"])
    main(["decode", "--encoded", f"{tmp_path}/ids", "--output", f"{tmp_path}/texts"])
    decoded = spark.read.parquet(f"{tmp_path}/texts").select("doc_id", "decoded")
    assert_rows_equal(decoded, [(doc_id, text or "") for doc_id, text in ROWS])


def test_pack_respects_token_piece_and_attention_limits(spark, documents, tmp_path):
    limits = ["--tokens", "64", "--pieces", "2", "--attention-share", "0.25"]
    main(
        ["pack", "--documents", documents, *limits, "--output", f"{tmp_path}/sequences"]
    )
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    for row in sequences:
        lengths = [
            end - start
            for start, end in zip(row.offsets, [*row.offsets[1:], len(row.ids)])
        ]
        assert (
            sum(lengths) <= 64
            and len(lengths) <= 2
            and sum(length**2 for length in lengths) <= 64**2 / 4
        )
    assert sum(row.ids.count(2) for row in sequences) == len(ROWS)


def test_does_not_overwrite_existing_output(spark, documents):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fingerprint", "--documents", documents, "--output", documents])
    assert_rows_equal(spark.read.parquet(documents), ROWS)
