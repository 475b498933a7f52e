"""Operators that turn web pages, documents and conversations into training data for language models.

All operators handle edge cases the same way. Null text is treated as empty, and rows with a null ID are dropped.
Rows are deduplicated by ID, keeping the one whose content sorts last. Extra columns are
ignored regardless of their names, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
