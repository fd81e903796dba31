"""Marketplace analytics on Spark.

Validates raw orders, payments and items, reconciles what was sold with what was
paid, builds an item-grain analytical base table, and derives cohorts, baskets,
RFM segments, churn scores, statistical tests and dashboard tables from it.
Every job is a DataFrame (or ``pyspark.ml``) plan, so the same code runs on a
laptop sample and on a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (pandas UDFs, mapInPandas bodies) are
# pickled with their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
