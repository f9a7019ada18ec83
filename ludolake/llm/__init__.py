"""Operators that turn a crawled corpus into training data for language models.

A documents table has an integer ``doc_id`` and a ``text`` column. Each operator's docstring
describes how it handles nulls, ties and duplicate rows. All operators follow these rules:

* Texts are processed in full, without truncation.
* Empty input produces an empty result with the usual schema.
* Unused columns are ignored or passed through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
