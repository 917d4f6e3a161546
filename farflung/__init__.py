"""Spark jobs that summarize large collections of text, labelled records and points."""

import sys

from pyspark import cloudpickle

# Pickle by value so tasks include the NumPy helpers they call and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
