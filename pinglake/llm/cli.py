"""CLI for the corpus operators. Each command reads Parquet tables and writes its full result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm.chat import format_conversations
from pinglake.llm.fingerprints import with_fingerprints
from pinglake.llm.licenses import scan_licenses
from pinglake.llm.packing import (
    EOS_TOKEN_ID,
    DEFAULT_TOKENIZER_FILE,
    BinPackingConfig,
    pack_documents,
    build_training_sequences,
)
from pinglake.llm.search import quantise, top_inner_products
from pinglake.llm.sentence_pieces import decode, encode
from pinglake.llm.simhash import drop_near_duplicates, near_duplicates
from pinglake.llm.substring_dedup import remove_seen_windows, repeated_windows
from pinglake.llm.suffix_dedup import maximal_repeats, remove_repeats
from pinglake.llm.toxicity import MAX_TRAINING_ROWS, drop_toxic, fit_from_toxic_labels
from pinglake.session import build_session
from pinglake.sources.parquet import parquet_writer


def _drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a classifier chain on the labelled documents, then drop all documents it classifies as toxic."""
    return drop_toxic(
        documents,
        fit_from_toxic_labels(documents, labels, max_training_rows),
        threshold,
    )


def _pack(
    documents: DataFrame,
    tokens: int = BinPackingConfig.tokens,
    pieces: int = BinPackingConfig.documents,
    attention_share: float = 1.0,
    tokenizer: str = DEFAULT_TOKENIZER_FILE,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents into token id sequences, with limits on tokens, pieces and the fraction of full attention cost."""
    config = BinPackingConfig(tokens, pieces, int(attention_share * tokens**2))
    return build_training_sequences(
        pack_documents(documents, config, tokenizer, end_id, keep_ids=True)
    )


def _search(queries: DataFrame, embeddings: DataFrame, k: int = 20) -> DataFrame:
    """Quantise the queries and embeddings, then run an exact top-k inner product search for each query."""
    return top_inner_products(quantise(queries), quantise(embeddings), k)


COMMANDS = {
    "drop-toxic": _drop_toxic,
    "scan-licenses": scan_licenses,
    "group-near-duplicates": near_duplicates,
    "drop-near-duplicates": drop_near_duplicates,
    "list-repeats": maximal_repeats,
    "remove-repeats": remove_repeats,
    "list-windows": repeated_windows,
    "remove-seen-windows": remove_seen_windows,
    "fingerprint": with_fingerprints,
    "encode": encode,
    "decode": decode,
    "format-chats": format_conversations,
    "pack": _pack,
    "search": _search,
}
"""Options are derived from each operator's signature: a path per DataFrame, and a value per number or string."""


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m pinglake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, operator in COMMANDS.items():
        description = inspect.getdoc(operator).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n\n")[0], description=description
        )
        for parameter in inspect.signature(operator).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is DataFrame:
                subparser.add_argument(flag, required=True, metavar="TABLE")
            elif parameter.annotation in (int, float, str):
                default = parameter.default
                subparser.add_argument(
                    flag,
                    type=parameter.annotation,
                    default=default,
                    help=f"default: {default}",
                )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    operator = COMMANDS[args.pop("command")]
    output_path = args.pop("output")
    spark = SparkSession.getActiveSession() or build_session()
    param_types = inspect.get_annotations(operator)
    tables = {
        name: spark.read.parquet(path)
        for name, path in args.items()
        if param_types[name] is DataFrame
    }
    parquet_writer(operator(**args | tables), "errorifexists").save(output_path)
