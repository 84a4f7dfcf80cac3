"""Build and analyze half-day class timetables for many schools at once on Spark."""

import sys

from pyspark import cloudpickle

from termloom.session import build_session
from termloom.settings import Settings
from termloom.sinks.output import Output

__all__ = ["Output", "Settings", "build_session"]

# Pickle the package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
