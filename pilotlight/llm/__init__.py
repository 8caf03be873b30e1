"""Operators that turn a raw text corpus into training data for language models.

Input documents have an integer ``doc_id`` and a ``text`` column. Unless an operator says otherwise,
null text is treated as empty, IDs may be null or duplicated, other columns are ignored regardless
of name, texts are never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
