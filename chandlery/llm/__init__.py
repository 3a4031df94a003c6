"""Training data preparation for language models: filtering, deduplication, scoring and packing.

Operators take and return DataFrames; `jobs` applies them to a folder of tables. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
