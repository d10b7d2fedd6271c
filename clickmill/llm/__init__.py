"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Both are nullable, and neither
has to be unique: together they form a document's composite key, so rows that match on both are the
same document and get the same result. Other columns are ignored or passed through, regardless of
name. Texts are never split, so a task needs memory proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
