"""LLM training data preparation: text extraction, filtering, deduplication and mixing.

Every operator takes DataFrames and returns a DataFrame. Operators that score or flag documents
return each input row once with result columns added. An input column with the same name as a
result column is overwritten, and all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
