"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. :mod:`tripmill.llm.queries` applies them to
a folder of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
