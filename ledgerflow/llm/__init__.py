"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents, names its identifier and text
columns through parameters, reads no other column and treats a null text as
empty. The work inside tasks is numpy over Arrow batches; Spark partitions and
shuffles it.

Functions of this package travel to the executors by value, so executors need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
