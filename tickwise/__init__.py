"""tickwise: per-symbol market signals from landed price and news data, built on Spark.

The package turns landed price-API and news-API responses into typed tables, scores
article sentiment with a lexicon as a distributed job, and joins per-symbol price and
sentiment aggregates into feature sets. Every transformation is a ``DataFrame -> DataFrame``
function; reads and writes sit at the edges (``tickwise.sources``) and end-to-end jobs live
in ``tickwise.plans``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (grouped pandas functions, pandas UDFs) travel with
# the task by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
