"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, ignores
all other columns regardless of name, and returns one row per input row. The ``drop_*`` variants
instead filter the input and preserve all its columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
