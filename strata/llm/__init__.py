"""Operators for preparing language-model training data at scale.

Functions of this package that run inside Spark tasks are sent along with the
jobs, so executors need the listed Python packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
