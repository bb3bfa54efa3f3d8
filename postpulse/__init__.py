"""postpulse: event summaries of social-media posts on Spark.

Rankings of keywords, locations and most-liked posts; topic searches with
summaries and sentiment; and streaming versions that keep them current.
Every job is a DataFrame plan that Spark partitions and shuffles.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs on executors (pandas functions, model callbacks)
# is shipped with each task by value, so executors need not have this
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
