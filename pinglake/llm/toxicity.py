"""Multi-label toxicity classification using a classifier chain (see ``chains``) over words and word stems.

Spark takes a bounded sample of the labelled documents, counts terms and selects the most discriminative ones. Only the
sample's features for those terms are collected to the driver to fit the chain. Scoring is one pass without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import (
    to_bytes_list,
    pack_lists,
    split_normalized_words,
    offsets_to_row_indices,
    unpack_lists,
)
from pinglake.llm.chains import ClassifierChain, SparseFeatures, fit_classifier_chain
from pinglake.llm.documents import Columns, draw, store, text, with_arrow_columns
from pinglake.session import ensure_min_parallelism

# Common English keywords for each type of abuse. Only used to categorize documents that are already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2048

_STEM_BYTES = (4, 5, 6)
# A candidate term must be this many times as frequent in toxic documents as in others, which keeps features sparse.
_MIN_LIFT = 4
_MIN_DOCUMENT_FREQUENCY = 2
_L2_PENALTY = 0.1
_SPARSE_ROW_SCHEMA = "columns ARRAY<BIGINT>, values ARRAY<DOUBLE>"


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    encoded = terms.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(encoded.dictionary), repeat(seed)),
        np.uint64,
    )
    return hashes.view(np.int64)[encoded.indices.to_numpy()]


def _count_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[SparseFeatures, np.ndarray]:
    """Return a sparse term frequency matrix and its column terms: ``vocabulary`` if given, else all observed terms.

    A term is the hash of a word or word prefix. Counts are normalized by the text's word count and log-scaled, so long
    texts are not penalized.
    """
    words, offsets = split_normalized_words(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary())
    word_idx = encoded.indices.to_numpy()
    row_idx = offsets_to_row_indices(offsets)
    terms = [
        _hash_terms(unique_words, 0),
        *(
            _hash_terms(pc.binary_slice(unique_words, 0, size), size)
            for size in _STEM_BYTES
        ),
    ]
    if vocabulary is None:
        vocabulary = pc.unique(np.concatenate(terms)).to_numpy()

    flat_indices = []
    for term_hashes in terms:
        col_idx = (
            pc.index_in(term_hashes, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()[word_idx]
        )
        flat_indices.append(
            row_idx[col_idx >= 0] * len(vocabulary) + col_idx[col_idx >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    term_freq_pct = 100 * counts / np.diff(offsets)[rows]
    return (
        SparseFeatures(
            rows, columns, np.log1p(term_freq_pct), (len(texts), len(vocabulary))
        ),
        vocabulary,
    )


class Vocabulary(NamedTuple):
    """A model's input ``terms``, each weighted by ``emphasis``, a log ratio of toxic to clean frequency, as in
    Wang and Manning, "Baselines and bigrams" (2012), so that discriminative terms can be learned from few examples.
    """

    terms: np.ndarray
    emphasis: np.ndarray

    def features(self, texts: pa.Array) -> SparseFeatures:
        """Return the weighted feature matrix, with one row per text and one column per term."""
        term_freqs, _ = _count_terms(texts, self.terms)
        return term_freqs._replace(
            value=term_freqs.value * self.emphasis[term_freqs.column]
        )


def _to_sparse_rows(features: SparseFeatures, columns: np.ndarray) -> Columns:
    offsets = np.searchsorted(features.row, np.arange(features.shape[0] + 1))
    return {
        "columns": pack_lists(columns, offsets),
        "values": pack_lists(features.value, offsets),
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain over ``vocabulary``. The last category determines toxicity; ``accuracy`` is out-of-fold."""

    categories: tuple[str, ...]
    vocabulary: Vocabulary
    chain: ClassifierChain
    accuracy: Mapping[str, float]


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids by hash and return their ``text`` and ``categories`` columns.

    Labels with a null id or all-null categories are ignored. Conflicting labels resolve to positive, and duplicate
    document ids resolve to the lexicographically largest text.
    """
    label_aggs = [
        F.max((F.col(name).cast("double") > 0).cast("int")).alias(name)
        for name in categories
    ]
    by_id = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*label_aggs)
        .dropna("all", subset=list(categories))
    )
    sampled_labels = F.broadcast(
        draw(store(by_id.withColumn("lot", F.xxhash64("doc_id"))), "lot", max_rows)
    )
    joined = documents.select("doc_id", text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return (
        joined.groupBy("doc_id", *categories)
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def with_weak_labels(
    examples: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Add weak labels to examples that only have a ``toxic`` label: one category per seed word list, plus ``coded``
    for toxic examples that match no seed word, such as those in another language."""
    words = F.split(F.lower(text()), r"\P{L}+")
    rules = {
        name: F.arrays_overlap(words, F.lit(list(seeds)))
        for name, seeds in seed_words.items()
    }
    rules["coded"] = ~F.arrays_overlap(
        words, F.lit([seed for seeds in seed_words.values() for seed in seeds])
    )
    return examples.withColumns(
        {
            name: ((F.col("toxic") > 0) & is_match).cast("int")
            for name, is_match in rules.items()
        }
    )


def _select_terms_by_chi_squared(examples: DataFrame, max_terms: int) -> Vocabulary:
    """Select the terms most strongly associated with a positive last label, ranked by the chi-squared statistic."""

    def extract_terms(texts: pa.Array) -> Columns:
        features, terms = _count_terms(texts)
        return _to_sparse_rows(features, terms[features.column])

    labelled = examples.select(
        "text", F.element_at("targets", -1).alias("toxic")
    ).filter("NOT isnan(toxic)")
    n_toxic, n_clean = labelled.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    # Sum as decimals so the result is independent of row order; training would amplify floating-point differences.
    toxic_sum, clean_sum = (
        f"double(sum(CAST(value * {mask} AS DECIMAL(8, 6))))"
        for mask in ("toxic", "(1 - toxic)")
    )
    term_stats = (
        with_arrow_columns(labelled, extract_terms, _SPARSE_ROW_SCHEMA, text())
        .selectExpr("inline(arrays_zip(columns, values)) AS (term, value)", "toxic")
        .groupBy("term")
        .agg(
            F.expr(f"log1p({toxic_sum} / ({clean_sum} + 1)) AS emphasis"),
            F.expr("sum(1 - toxic) AS clean"),
            F.expr("sum(toxic) AS toxic"),
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    denominator = (toxic + clean) * (n_toxic + n_clean + 1 - toxic - clean)
    chi_squared = (toxic * n_clean - clean * n_toxic) ** 2 / denominator
    candidates = term_stats.filter(
        (toxic >= _MIN_DOCUMENT_FREQUENCY)
        & (toxic * n_clean >= _MIN_LIFT * clean * n_toxic)
    )
    selected = candidates.orderBy(chi_squared.desc(), "term").take(max_terms)
    return Vocabulary(
        np.array([row.term for row in selected], np.int64),
        np.array([row.emphasis for row in selected]),
    )


def fit_toxicity(
    examples: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    n_folds: int = 5,
) -> ToxicityModel:
    """Fit a classifier chain over ``categories``, in that order, on at most ``max_rows`` of the ``examples``.

    Examples have a ``text`` and one column per category: 1, 0, or null if unknown. Identical texts share a fold. A
    category with no labels gets probability 0.5, so a model trained without labels rejects nothing. Training is
    deterministic regardless of row order or partitioning.
    """
    targets = F.array(
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))
            for name in categories
        )
    )
    train = examples.select(text().alias("text"), targets.alias("targets"))
    train = store(
        train.selectExpr(
            "*",
            "xxhash64(text, targets) AS lot",
            f"pmod(xxhash64(text), {n_folds}) AS fold",
        )
    )
    vocabulary = _select_terms_by_chi_squared(ensure_min_parallelism(train), max_terms)

    def extract_features(texts: pa.Array) -> Columns:
        features = vocabulary.features(texts)
        return _to_sparse_rows(features, features.column)

    featurized = store(
        with_arrow_columns(train, extract_features, _SPARSE_ROW_SCHEMA, text()).drop(
            "text"
        )
    )
    sample = draw(featurized, "lot", max_rows).toArrow()
    (columns, offsets), (values, _), (flat_labels, _) = (
        unpack_lists(sample[name].combine_chunks())
        for name in ("columns", "values", "targets")
    )
    shape = len(sample), len(vocabulary.terms)
    features = SparseFeatures(
        offsets_to_row_indices(offsets), columns.to_numpy(), values.to_numpy(), shape
    )
    labels = flat_labels.to_numpy().reshape(len(sample), len(categories))
    chain, out_of_fold = fit_classifier_chain(
        features, labels, sample["fold"].to_numpy(), _L2_PENALTY
    )
    accuracy = ((out_of_fold > 0.5) == labels).sum(axis=0) / np.maximum(
        (~np.isnan(labels)).sum(axis=0), 1
    )
    return ToxicityModel(
        tuple(categories), vocabulary, chain, dict(zip(categories, accuracy.tolist()))
    )


def fit_from_toxic_labels(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the chain (insult, contempt, coded, toxic) on at most ``max_rows`` ``labels`` (``doc_id``, ``toxic``)."""
    examples = with_weak_labels(
        sample_labelled_documents(documents, labels, ["toxic"], max_rows)
    )
    return fit_toxicity(examples, [*SEED_WORDS, "coded", "toxic"], max_rows)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability per category, and ``is_toxic``, true if the last exceeds ``threshold``.

    Null or empty text is scored like text with no vocabulary terms. See the ``documents`` module for other edge cases.
    """
    score_columns = [f"{category}_score" for category in model.categories]

    def predict_probabilities(texts: pa.Array) -> Columns:
        return dict(
            zip(score_columns, model.chain.predict(model.vocabulary.features(texts)).T)
        )

    ddl = ", ".join(f"{name} DOUBLE" for name in score_columns)
    scored = with_arrow_columns(
        ensure_min_parallelism(documents), predict_probabilities, ddl, text()
    )
    return scored.withColumn("is_toxic", F.col(score_columns[-1]) > threshold)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving the input columns."""
    scored = score_toxicity(
        documents.select("text", F.struct("*").alias("document")), model, threshold
    )
    return scored.filter("NOT is_toxic").select("document.*")
