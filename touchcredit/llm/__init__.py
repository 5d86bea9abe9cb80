"""Prepare a text corpus and its embeddings for language model training.

Cleaning        ``quality``, ``toxicity``, ``secret_scan``, ``sanitisation``
Deduplication   ``simhash``, ``substring_dedup``
Tokenisation    ``bpe``, ``packing``
Search          ``threshold_search``, ``neighbour_graph``

Documents have an integer ``doc_id`` and a ``text`` column; vectors have an integer ``vec_id`` and
an ``embedding`` column. ``queries`` applies each operator to a directory of tables. The rest of the
library does not depend on this package.
"""
