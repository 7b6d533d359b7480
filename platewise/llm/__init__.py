"""Operators that prepare a document corpus for language model training.

All operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and handle edge
cases consistently:

- ``doc_id`` identifies a document. Rows with a null id are dropped, and rows that share an id are
  deduplicated (``documents.deduplicate_by_doc_id``).
- Null text is treated as empty. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of name. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
