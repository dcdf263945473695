"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes and returns DataFrames with a document
id and its text, so operators can be chained or used alone.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
