"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
