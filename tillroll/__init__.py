"""Retail invoice analytics on Spark.

Turns raw invoice lines into cleaned transaction layers, sales and data-quality
reports, RFM scores and segments, K-Means customer clusters and market-basket
rules.  Every operator is a function from DataFrames to DataFrames that builds a
lazy Spark plan; the caller owns the SparkSession.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions to Python workers by value, so pandas
    # tasks run on executors where the package is not installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
