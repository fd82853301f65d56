"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that
add columns overwrite existing columns of the same name and preserve all others.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
