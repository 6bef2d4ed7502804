"""Operators that turn a raw corpus into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. All operators handle edge
cases the same way: null text is treated as empty, IDs may be null or duplicated, and extra columns
never cause conflicts. An input column with the same name as a result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
