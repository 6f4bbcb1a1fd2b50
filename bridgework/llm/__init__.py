"""Jobs that turn raw text into training data: language, duplicates, contamination, licences, tokens, chats.

Each module holds one operator (DataFrames in, DataFrame out) and the job that
applies it to a folder of tables. Functions that run inside tasks ship with the
job, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
