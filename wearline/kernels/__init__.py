"""NumPy kernels that run inside Spark tasks on already partitioned data.

These modules import nothing else from the library and are pickled by value with each task, so
executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
