"""Operators that turn raw documents into training data for language models.

A *documents* table has the columns ``doc_id`` and ``text``; other columns are ignored or passed through
unchanged, regardless of name. Each row is a separate document, even if its ID is null or
duplicated, and null text is treated as empty. Each operator documents how it handles these cases.

Task code is pickled by value, so executors need numpy, pyarrow, xxhash and
tokenizers, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
