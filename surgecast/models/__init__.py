"""Tree-ensemble models: training, storage, scoring and attribution.

All Python code that runs inside Spark tasks lives in this package. It is pickled by value with the
tasks, so executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
