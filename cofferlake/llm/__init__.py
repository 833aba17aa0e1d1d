"""Text preprocessing for language model training: extraction, filtering, deduplication, packing and sharding.

Unless documented otherwise, operators treat null text as an empty string, treat duplicate rows as
separate documents, and return an empty DataFrame for empty input. Output columns overwrite existing
columns of the same name; all other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
