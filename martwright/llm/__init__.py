"""Operators that turn a table of documents into training data for language models.

Each document is a row with an integer ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
