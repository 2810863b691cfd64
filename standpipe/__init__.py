"""Spark jobs that turn water and sanitation forecasts and surveys into dashboard tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that functions run in Python workers are serialized with their
# tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
