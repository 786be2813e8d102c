"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` column and a
string `text` column, and follow these rules:

- Each input row produces one output row, so empty input produces empty output. Duplicate rows get
  identical results.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Extra columns, null or not, never affect the result. Operators that pass them through overwrite
  any that share a name with an output column.
"""

from pyspark import cloudpickle

import factwatch

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(factwatch)
