"""Queries that run the corpus operators on a directory of tables, with settings suited to a production corpus.

Large outputs are returned as SHA-256 digests, which makes two runs, or two implementations, cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm.licenses import scan_licenses
from pinglake.llm.packing import pack_documents
from pinglake.llm.search import quantise, top_inner_products
from pinglake.llm.sentence_pieces import round_trip
from pinglake.llm.simhash import near_duplicates
from pinglake.llm.substring_dedup import remove_seen_windows
from pinglake.llm.suffix_dedup import remove_repeats
from pinglake.llm.toxicity import fit_from_toxic_labels, score_toxicity

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
"""The DuckDB SQL equivalent of ``exact_top_k_search``."""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier chain on ``labels`` and return each document's ``is_toxic`` flag and category probabilities."""
    documents = _read_document_texts(spark, data_dir)
    model = fit_from_toxic_labels(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    score_columns = (f"{category}_score" for category in reversed(model.categories))
    return score_toxicity(documents, model).select("doc_id", "is_toxic", *score_columns)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus and summarise the result per document."""
    return remove_repeats(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and summarise the result per document."""
    deduplicated = remove_seen_windows(_read_document_texts(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return each document piece's sequence id and offset."""
    return pack_documents(_read_document_texts(spark, data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster, linking documents within Hamming distance 4."""
    clusters = near_duplicates(_read_document_texts(spark, data_dir))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    return round_trip(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licences and return base phrase positions and the labels of all matching templates."""
    scanned = scan_licenses(_read_document_texts(spark, data_dir)).selectExpr(
        "*", "filter(matches, match -> match.is_base) AS base"
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, return the top 20 other embeddings by inner product after quantisation."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
