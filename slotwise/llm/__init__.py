"""Operators that prepare text for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to the ``documents``, ``labels`` and ``benchmark`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# The functions that run in Python workers are sent with their code, so that
# this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
