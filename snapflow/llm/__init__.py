"""Operators that prepare text corpora for training language models. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
