"""Operators that prepare text corpora for training language models.

| Module | What it does |
| --- | --- |
| ``url_filter`` | Applies allowlist and blocklist rules, and propagates blocks to URL aliases |
| ``warc`` | Writes WARC files and reads them by byte range |
| ``quality`` | Trains a model on graded ratings and filters documents by predicted grade |
| ``near_duplicates`` | Clusters near-duplicate documents by weighted shingle similarity |
| ``repeats`` | Deduplicates passages across the corpus, keeping the first occurrence |
| ``decontamination`` | Finds and removes benchmark passages |
| ``language_model`` | Scores documents with an n-gram model of the corpus |
| ``vector_search`` | Runs exact top-k inner product search for each query vector |
| ``packing`` | Packs tokenized examples into training sequences |
| ``sharding`` | Assigns groups of documents to shards of nearly equal size |

``queries`` runs each operator on exported tables. Documents have ``doc_id`` (bigint) and ``text``
columns. This package additionally requires ``xxhash``, ``zstandard`` and ``tokenizers`` on every
node. Nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
