"""NumPy routines that run inside Spark tasks, on groups or batches of bounded size.

They are pickled by value, so the package does not need to be installed on the executors. For that to
work, they must not import anything from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
