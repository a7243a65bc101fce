"""Corpus pipeline: toxicity filtering, near-duplicate removal, passage deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of input tables. Every stage except the last preserves the columns of ``docs``. See each operator for how it
handles nulls, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.llm.documents import materialize_and_clean_up
from pinglake.llm.packing import pack_documents
from pinglake.llm.queries import read_corpus_table
from pinglake.llm.simhash import drop_near_duplicates
from pinglake.llm.suffix_dedup import remove_repeats
from pinglake.llm.toxicity import drop_toxic, fit_from_toxic_labels

MIN_PASSAGE_BYTES = 250
"""About 50 short words. The pipeline should remove any duplicate passage longer than that."""


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled documents in ``sf_dir``."""
    model = fit_from_toxic_labels(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return drop_toxic(docs, model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each duplicate passage, and drop documents that become empty.

    Documents without duplicate passages, including null and empty ones, are returned unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduplicated_df = remove_repeats(nested_df, MIN_PASSAGE_BYTES)
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns["text"] = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    if "n_chars" in columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(n_chars)
    filtered_df = deduplicated_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_bytes"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
