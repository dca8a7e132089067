"""Bot detection for advertising click streams, in batch and streaming modes."""

import sys

from pyspark import cloudpickle

from burstwatch.limits import Limits
from burstwatch.rules import SlidingRule, TumblingRule

__all__ = ["Limits", "SlidingRule", "TumblingRule"]

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
