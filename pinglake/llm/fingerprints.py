"""Document fingerprinting with closed syncmers, using only native Spark expressions.

A k-mer is a sequence of ``k`` consecutive words. It is a *closed syncmer* if its first or last s-mer (``s`` consecutive
words) has the minimum hash of all its s-mers; see Edgar, "Syncmers are more sensitive than minimizers" (2021).
Selection depends only on the k-mer, so a k-mer selected in one text is selected in every text, regardless of context.
Any span of ``2k - s - 1`` words contains a syncmer. The selected k-mers and their positions are a text's *anchors*.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.documents import text
from pinglake.llm.expressions import let

_POSITION_MASK = 2**31 - 1
_SIDE_FLAG = 2**31


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths in words. ``separator`` is the word delimiter regex; "" splits into characters,
    for scripts without spaces."""

    k: int = 5
    s: int = 2
    separator: str = r"\s"

    def __post_init__(self):
        if not 1 <= self.s < self.k:
            raise ValueError(
                "The inner run must be shorter than the k-mer, and not empty"
            )


def _hash_kmer(words: Column, start: Column, length: int) -> Column:
    return F.hash(*(F.get(words, start + offset) for offset in range(length)))


def _encode_anchor(value: Column, position: Column) -> Column:
    return F.shiftleft(value.cast("long"), 32) + position


def anchors(text_col: Column, syncmers: SyncmerConfig = SyncmerConfig()) -> Column:
    """Return a text's anchors in order, as BIGINTs with the k-mer hash in the high 32 bits and position in the low 32.

    A text with words but no syncmer gets one anchor that hashes all its words, so short texts remain distinguishable.
    A text without words has no anchors.
    """
    k, s = syncmers.k, syncmers.s

    def select_syncmers(words: Column, smers: Column) -> Column:
        def anchor_at(first: Column, position: Column) -> Column:
            *middle, last = (
                F.get(smers, position + offset) for offset in range(1, k - s + 1)
            )
            is_closed = (
                F.least(first, last) <= F.least(first, *middle)
                if middle
                else F.lit(True)
            )
            return F.when(
                is_closed, _encode_anchor(_hash_kmer(words, position, k), position)
            )

        return F.array_compact(
            F.transform(
                F.slice(smers, 1, F.greatest(F.size(words) - k + 1, F.lit(0))),
                anchor_at,
            )
        )

    def build_anchors(words: Column) -> Column:
        fallback = F.array(_encode_anchor(F.hash(words), F.lit(0)))
        smers = F.transform(words, lambda _, position: _hash_kmer(words, position, s))
        selected = let(smers, lambda hashes: select_syncmers(words, hashes))
        return let(
            selected,
            lambda arr: F.when(
                (F.size(arr) == 0) & (F.size(words) > 0), fallback
            ).otherwise(arr),
        )

    words = F.array_remove(
        F.split(F.coalesce(text_col, F.lit("")), syncmers.separator), ""
    )
    return let(F.transform(words, lambda word: F.xxhash64(word)), build_anchors)


def _extract_anchor_hashes(anchor_list: Column) -> Column:
    return F.transform(anchor_list, lambda anchor: F.shiftright(anchor, 32).cast("int"))


def fingerprint(anchor_list: Column) -> Column:
    """Encode anchors as a hexadecimal string with 16 digits per anchor."""
    return F.lower(
        F.array_join(
            F.transform(anchor_list, lambda anchor: F.lpad(F.hex(anchor), 16, "0")), ""
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of the k-mers in two anchor lists. Two empty lists score 1."""

    def compute_jaccard(sets: Column) -> Column:
        total_size = F.size(sets[0]) + F.size(sets[1])
        intersection_size = F.size(F.array_intersect(sets[0], sets[1]))
        return let(
            intersection_size,
            lambda count: F.coalesce(
                F.try_divide(count, total_size - count), F.lit(1.0)
            ),
        )

    return let(
        F.array(
            F.array_distinct(_extract_anchor_hashes(left)),
            F.array_distinct(_extract_anchor_hashes(right)),
        ),
        compute_jaccard,
    )


def align_anchors(left: Column, right: Column) -> Column:
    """Return a struct describing the largest set of shared anchors with the same shift, or null if none are shared.

    ``shift`` is the position in ``right`` minus the position in ``left``. ``n_anchors`` counts the anchors with that
    shift, which span positions ``first`` to ``last`` in ``left``. Ties go to the larger shift. A k-mer that repeats
    within a text is counted once.
    """

    def find_matches(merged: Column) -> Column:
        """Pack each shared k-mer's shift (high bits) and position (low bits). Sorting made matches adjacent."""

        def encode_match(anchor: Column, i: Column) -> Column:
            next_anchor = F.get(merged, i + 1)
            position = anchor.bitwiseAND(_POSITION_MASK)
            is_match = F.shiftright(anchor.bitwiseXOR(next_anchor), 31) == 1
            return F.when(
                is_match,
                _encode_anchor(
                    next_anchor.bitwiseAND(_POSITION_MASK) - position, position
                ),
            )

        return F.sort_array(F.array_compact(F.transform(merged, encode_match)))

    def find_longest_run(matches: Column) -> Column:
        def mark_run_start(match: Column, i: Column) -> Column:
            return F.when(
                ~F.shiftright(match, 32).eqNullSafe(
                    F.shiftright(F.get(matches, i - 1), 32)
                ),
                i,
            )

        def build_run(start: Column, end: Column) -> Column:
            end = F.coalesce(end, F.size(matches))
            return F.struct(
                (end - start).alias("n_anchors"),
                F.shiftright(matches[start], 32).alias("shift"),
                matches[start].bitwiseAND(_POSITION_MASK).alias("first"),
                matches[end - 1].bitwiseAND(_POSITION_MASK).alias("last"),
            )

        run_starts = F.array_compact(F.transform(matches, mark_run_start))
        return let(
            run_starts,
            lambda starts: F.array_max(
                F.zip_with(starts, F.slice(starts, 2, F.size(starts)), build_run)
            ),
        )

    merged = F.sort_array(
        F.concat(left, F.transform(right, lambda anchor: anchor + _SIDE_FLAG))
    )
    return let(let(merged, find_matches), find_longest_run)


def with_fingerprints(
    documents: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add ``anchors`` and their hex encoding, ``fingerprint``. Both are empty for null or blank text.

    Identical texts have identical fingerprints. See the ``documents`` module for other edge cases.
    """
    anchors_df = documents.withColumn("anchors", anchors(text(), syncmers))
    return anchors_df.withColumn("fingerprint", fingerprint(F.col("anchors")))
