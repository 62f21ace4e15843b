"""Operators for preparing text corpora: counting, cleaning, de-duplicating, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with this package's code, so that the workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
