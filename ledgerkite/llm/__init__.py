"""Operators for preparing language-model training data: scoring, deduplication, decontamination,
chat formatting and sequence packing over a folder of document tables.

Each module has a general operator over DataFrames and a job ``(spark, folder) -> DataFrame`` that
applies it to the folder's tables with production settings. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
