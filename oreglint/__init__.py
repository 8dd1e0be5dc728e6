"""oreglint: market-text signals, portfolios and backtests as Spark DataFrame jobs.

The package turns landed news, forum, earnings, price and fund-holdings data into
per-ticker sentiment and price features, model predictions, ranked books, trade
lists and performance metrics.  Every operator is a lazy ``DataFrame -> DataFrame``
function (``oreglint.operators``); ``oreglint.plans`` wires them to the Parquet
tables of a data folder, and ``oreglint.streaming`` keeps texts and the daily
rollup current as payload files land.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (model fits, the classifier) are shipped
# with their code, so executors need not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
