"""Operators that prepare large text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python code of these operators travels to the executors with each task, so
# they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
