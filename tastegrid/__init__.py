"""Online matrix factorization for rating prediction, on PySpark."""

import sys

from pyspark import cloudpickle

from tastegrid.model import Model
from tastegrid.session import build_session
from tastegrid.settings import Settings

__all__ = ["Model", "Settings", "build_session"]

# Pickle this package's task functions by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
