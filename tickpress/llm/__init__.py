"""Operators that turn a table of documents into training data for language models.

Documents have an integer `doc_id` column and a `text` column. A word is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return. See README.md in this package for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
