"""Multi-touch marketing attribution on Spark: computes return on ad spend (ROAS) from touches, orders and spend."""

import sys

from pyspark import cloudpickle

from touchledger.models.lineage import Models
from touchledger.session import build_session

# Pickle the functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Models", "build_session"]
