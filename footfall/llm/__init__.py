"""Text corpus preprocessing for language model training.

Each operator has its own module, which ends with a predefined query over a data directory.
Per-document operators are column functions, so they need no shuffle and are unaffected by a
table's other columns. Nothing else in footfall depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
