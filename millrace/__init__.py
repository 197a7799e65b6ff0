"""Millrace turns raw feeds into clean tables with PySpark.

It ingests change streams, REST services and CSV landing directories, and matches incoming records
against master data. See the README for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
