"""NumPy arithmetic that a task applies to one bounded block of rows.

The functions travel with the tasks that use them, so executors need NumPy and PyArrow but no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
