"""Operators that prepare text and embeddings for training language models.

Nothing else in the library depends on this package. The code that runs inside tasks is pickled by
value, so only its third-party dependencies have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
