"""Kernels that run inside Spark tasks on already partitioned data.

These modules import nothing from the rest of the library and are pickled by value with each task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
