"""Preprocessing of text corpora for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator selects only the columns it needs, so
extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
