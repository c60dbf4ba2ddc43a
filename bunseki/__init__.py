"""bunseki: statistical and business analysis of large tables on Spark.

Every operator takes DataFrames and column names and returns DataFrames.
Passes over rows run on Spark (SQL expressions and MLlib); only summaries
bounded by the number of columns, levels or model size reach the driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions run by Python workers (grouped pandas steps, streaming state) are
# shipped with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
