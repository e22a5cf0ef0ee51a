"""Operators that prepare text collections for language-model training."""

import sys

from pyspark import cloudpickle

# The functions run on executors travel with the tasks, so that the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
