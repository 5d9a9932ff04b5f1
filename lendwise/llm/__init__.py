"""Operators that prepare text corpora for training language models.

Functions that run inside Spark tasks are sent to the executors by value, so a
cluster needs only the third-party packages and not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
