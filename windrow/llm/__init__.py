"""Prepare text corpora for language model training.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row. Duplicate rows get identical results, and rows that only share an id are
  evaluated independently on their own text. Null ids are preserved and sort last where order matters.
- Other columns pass through unchanged. A column with the same name as an output column is replaced.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
