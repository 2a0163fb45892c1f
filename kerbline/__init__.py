"""Kerbline: section speed control and message analytics on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialised with their tasks.
# The package then only has to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
