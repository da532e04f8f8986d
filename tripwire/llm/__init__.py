"""Operators for preparing language-model training data, each a function over DataFrames.

They are independent of the alert jobs: nothing else in the library imports
this subpackage. Its functions travel with the tasks that run them, so the
executors need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
