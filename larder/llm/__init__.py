"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses
# them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
