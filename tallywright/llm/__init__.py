"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, each operator

- reads only an ID column (of any orderable type) and a text column, and ignores all other columns;
- treats null text as empty and never truncates text, regardless of length;
- returns one row per input row, with its ID as ``doc_id``, even for null IDs and duplicate rows;
- returns an empty result for empty input.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
