"""Corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Each operator's docstring lists its required input columns. Other columns pass through, except that
an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
