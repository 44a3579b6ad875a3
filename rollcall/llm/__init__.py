"""Operators that prepare a text corpus for training a language model.

Batch processing runs in Python on the executors. The code is pickled by value with each task, so
executors need numpy, PyArrow and regex installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
