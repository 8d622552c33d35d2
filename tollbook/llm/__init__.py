"""Operators that turn a raw text corpus into training data for language models.

The rest of the library doesn't depend on this package. The package's ``README.md`` describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
