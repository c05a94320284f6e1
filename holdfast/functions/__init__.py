"""Column expressions shared by the operators: bands, keys, hashes, dates, labels.

The pandas UDFs defined here are shipped to Python workers by value, so the
workers need pyspark, pandas and NumPy but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
