"""logloom: Spark-native analyses of Linux system logs.

Raw syslog lines from many machines go in as a DataFrame; every analysis is a
DataFrame-in, DataFrame-out function.  See ``README.md`` for the layout.
"""

import sys

from pyspark import cloudpickle

# Python steps send their own code along, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
