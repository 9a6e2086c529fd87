"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator returns every input row, including duplicates, with its
output columns added. An input column with the same name as an output column is overwritten; all
others pass through. Empty input produces an empty DataFrame with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
