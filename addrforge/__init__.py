"""Spark jobs that load, reconcile and audit address and reference data."""

import sys

from pyspark import cloudpickle

from addrforge.session import build_session
from addrforge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
