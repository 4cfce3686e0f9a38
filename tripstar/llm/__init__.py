"""Operators that prepare a text corpus for training language models.

All operators take document DataFrames with an integer ``doc_id`` column and a ``text`` column,
and follow these conventions:

- Every row is a document, even if its id is null or duplicated. Null text is treated as empty.
- Texts are processed whole. A task holds one size-limited batch, or a single oversized text.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
# Models and size-limited batches also ship in task closures, which Spark broadcasts when large.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
