"""Operators that prepare a text corpus for language model training.

Each takes a table of documents with an integer ``doc_id`` and a ``text`` column (plus ``lang`` or ``source`` where
documented). These conventions apply, along with any stated in the operator's own docstring:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- ``doc_id`` may be null or duplicated. Every row counts toward corpus statistics and gets its own result. Nulls
  sort last when selecting the smallest ID.
- Other columns are never read, regardless of name. Functions that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate results are written to the shared directory from ``waitlake.session``, so every operator tolerates
executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
