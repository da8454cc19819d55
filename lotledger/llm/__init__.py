"""Operators that turn a raw corpus into training data. The rest of the library does not use them.

All operators follow these conventions:

- Extra input columns are ignored or passed through. An output column overwrites any input column
  with the same name.
- Duplicates are merged by aggregations, which combine map-side before the shuffle. Joins on
  potentially skewed keys read materialized tables, so adaptive query execution can split skewed
  partitions. Work that is quadratic in group size is split into bounded tiles (`tiles.py`).
- Intermediate results used by several steps are materialized in the cluster's shared storage, so
  they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
