"""Detect licence notices using templates modelled on the SPDX matching guidelines.

In a template, ``[[...]]`` is an optional region that may contain nested markup, and ``<<name 1-20>>`` is a wildcard
matching that many words. All other words are required and must match exactly, ignoring ASCII case and punctuation.
Each template is compiled into a word-level automaton, and matching is vectorised over all start positions in a block
of texts, so run time is linear in text length for any input. The scan needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import (
    pack_lists,
    split_normalized_words,
    row_indices_at,
    run_start_mask,
)
from pinglake.llm.documents import Columns, text, with_arrow_columns
from pinglake.llm.license_templates import BASE_PHRASES, TEMPLATES
from pinglake.session import ensure_min_parallelism

_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|<<\w+ \d+-\d+>>)")
_MATCH_SCHEMA = (
    "label: STRING, is_base: BOOLEAN, start: BIGINT, end: BIGINT, score: DOUBLE"
)


class _Transition(NamedTuple):
    """A forward transition that consumes ``word`` if set, or otherwise skips any number of words in ``skipped``."""

    target: int
    word: str | None = None
    skipped: range = range(1)


class _Automaton(NamedTuple):
    """An NFA stored as outgoing edges per state. State 0 is the start state and ``len(edges)`` the accepting state."""

    edges: list[list[_Transition]]

    @property
    def words(self) -> list[str]:
        """The template's literal words, both required and optional."""
        return [edge.word for state in self.edges for edge in state if edge.word]

    def opening_words(self, state: int = 0) -> set[str]:
        """Return the words that can start a match."""
        if state == len(self.edges) or any(
            edge.skipped != range(1) for edge in self.edges[state]
        ):
            raise ValueError(
                "A template must have a mandatory word, and must not begin with a replaceable region"
            )
        return set().union(
            *(
                {e.word} if e.word else self.opening_words(e.target)
                for e in self.edges[state]
            )
        )


def _compile_template(template: str) -> _Automaton:
    edges: list[list[_Transition]] = []
    open_regions = []
    for part in _MARKUP_PATTERN.split(template):
        if part == "[[":
            open_regions.append(len(edges))
            edges.append([_Transition(len(edges) + 1)])
        elif part == "]]" and open_regions:
            edges[open_regions.pop()].append(_Transition(len(edges)))
        elif bounds := re.fullmatch(r"<<\w+ (\d+)-(\d+)>>", part):
            edges.append(
                [
                    _Transition(
                        len(edges) + 1,
                        skipped=range(int(bounds[1]), int(bounds[2]) + 1),
                    )
                ]
            )
        elif re.search(r"\]\]|<<|>>", part):
            raise ValueError(f"Broken markup in a template: {part!r}")
        else:
            for word in split_normalized_words(pa.array([part]))[0].to_pylist():
                edges.append([_Transition(len(edges) + 1, word)])
    if open_regions:
        raise ValueError(f"An optional region is not closed in {template!r}")
    return _Automaton(edges)


def _select_best_threads(threads: np.ndarray, row: int) -> np.ndarray:
    """Deduplicate NFA threads by text and ``threads[row]``, preferring more matched words, then the shortest span."""
    start, position, limit, n_matched = threads
    order = np.lexsort((position - start, -n_matched, threads[row], limit))
    return threads[:, order[run_start_mask(limit[order], threads[row, order])]]


class _LicenseScanner:
    def __init__(
        self,
        base_phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
    ):
        patterns = [*base_phrases, *templates]
        self._labels = pa.array([label for label, _ in patterns], pa.string())
        self._n_base = len(base_phrases)
        self._automata = [_compile_template(template) for _, template in patterns]
        vocabulary = sorted(
            {word for automaton in self._automata for word in automaton.words}
        )
        self._vocabulary = pa.array(vocabulary, pa.large_string())
        self._codes = {word: code for code, word in enumerate(vocabulary)}
        self._openers = [
            [self._codes[word] for word in automaton.opening_words()]
            for automaton in self._automata
        ]
        self._sizes = np.array([len(automaton.words) for automaton in self._automata])

    def _run(
        self,
        automaton: _Automaton,
        codes: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Run the NFA and return accepted threads, each a column of (start, position, text end, matched word count)."""
        pending = defaultdict(
            list, {0: [np.stack((starts, starts, limits, np.zeros_like(starts)))]}
        )
        while pending and (state := min(pending)) < len(automaton.edges):
            threads = _select_best_threads(np.hstack(pending.pop(state)), row=1)
            for edge in automaton.edges[state]:
                if edge.word:
                    successors = [
                        threads[:, codes[threads[1]] == self._codes[edge.word]]
                        + [[0], [1], [0], [1]]
                    ]
                else:
                    successors = [
                        threads + [[0], [count], [0], [0]] for count in edge.skipped
                    ]
                for next_threads in successors:
                    if (in_bounds := next_threads[1] <= next_threads[2]).any():
                        pending[edge.target].append(next_threads[:, in_bounds])
        accepted = np.hstack(
            [np.empty((4, 0), np.int64), *pending[len(automaton.edges)]]
        )
        return _select_best_threads(_select_best_threads(accepted, row=1), row=0)

    def scan(self, texts: pa.Array) -> Columns:
        words, offsets = split_normalized_words(texts)
        codes = np.append(
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy(), -1
        )
        candidate_starts = np.flatnonzero(
            np.isin(
                codes, [code for start_codes in self._openers for code in start_codes]
            )
        )
        results = [np.empty((4, 0), np.int64)]
        for index, (automaton, start_codes) in enumerate(
            zip(self._automata, self._openers)
        ):
            starts = candidate_starts[np.isin(codes[candidate_starts], start_codes)]
            start, end, _, n_matched = self._run(
                automaton, codes, starts, offsets[row_indices_at(offsets, starts) + 1]
            )
            results.append(
                np.stack((start, end, np.full(len(start), index), n_matched))
            )
        results = np.hstack(results)
        start, end, template_ids, n_matched = results[
            :, np.argsort(results[0], kind="stable")
        ]
        text_start = offsets[row_indices_at(offsets, start)]
        matches = {
            "label": self._labels.take(template_ids),
            "is_base": template_ids < self._n_base,
            "start": start - text_start,
            "end": end - text_start,
            "score": n_matched / self._sizes[template_ids],
        }
        matches_by_text = pack_lists(
            pa.record_batch(matches).to_struct_array(), np.searchsorted(start, offsets)
        )
        return {"n_words": np.diff(offsets), "matches": matches_by_text}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    base_phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Add ``n_words``, ordered licence ``matches``, their distinct sorted ``labels`` and the top ``score`` (0 if none).

    Each match has a ``label``, ``is_base``, ``start`` and ``end`` word offsets, and a ``score``: the fraction of the
    template's words that matched, including optional ones. Matches never span documents, and null or empty text has no
    matches. See the ``documents`` module for other edge cases.
    """
    ddl = f"n_words BIGINT, matches ARRAY<STRUCT<{_MATCH_SCHEMA}>>"
    scanned_df = with_arrow_columns(
        ensure_min_parallelism(documents),
        _LicenseScanner(base_phrases, templates).scan,
        ddl,
        text(),
    )
    summary = {
        "labels": "sort_array(array_distinct(matches.label))",
        "score": "nvl(array_max(matches.score), 0D)",
    }
    return scanned_df.withColumns(
        {name: F.expr(expression) for name, expression in summary.items()}
    )
