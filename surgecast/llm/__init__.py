"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Code that runs inside Spark tasks is pickled by
value, so executors need its dependencies but do not need the library itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
