"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its executor-side code is pickled by value, so
executors need NumPy, PyArrow, regex and xxhash, but do not need yardbook installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
