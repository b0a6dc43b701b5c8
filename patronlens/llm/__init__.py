"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Nothing else in the library imports this package. Its operators read only the specified columns,
so other columns may have any name. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
