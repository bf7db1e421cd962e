"""Operators that prepare a document corpus for language model training.

Each operator reads only the columns it needs from ``doc_id``, ``text``, ``lang`` and ``source``.
Other columns never affect the result, regardless of their names. Null text is treated as empty, and
an empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
