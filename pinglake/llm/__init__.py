"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

* Filtering: ``toxicity`` and ``licenses``.
* Deduplication: ``simhash`` for whole documents, ``suffix_dedup`` and ``substring_dedup`` for passages, and
  ``fingerprints`` for comparing two texts.
* Model input: ``sentence_pieces``, ``chat`` and ``packing``.
* Retrieval: ``search``.

``queries`` applies each operator to a directory of tables. See ``documents`` for the conventions shared by all
document operators.
"""
