"""Operators that prepare a corpus for training language models.

Nothing else in the library imports this package. ``jobs`` runs each operator on a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
