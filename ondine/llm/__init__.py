"""Jobs that prepare training text: near copies, leaks, filters, classifiers and mixing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them; executors needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
