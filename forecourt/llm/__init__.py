"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` columns, where each row is one document.
Words are delimited by ASCII whitespace, and lowercasing applies only to A-Z.

Task functions are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
