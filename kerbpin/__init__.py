"""Kerbpin geocodes parking tickets with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` and
``sinks`` the readers and writers, and ``plans`` and ``streaming`` the batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so executors can run the package's tasks without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
