"""Keelwatch: close approaches, tracks and traffic from ship position reports (AIS), on Spark."""

import sys

from pyspark import cloudpickle

from keelwatch.config import Area, NameRule, Period, Search

__all__ = ["Area", "NameRule", "Period", "Search"]
__version__ = "0.1.0"

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
