"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) or
conversation turns and returns a lazy DataFrame; ``jobs`` applies them to the
tables of a folder. Unless an operator says otherwise, a null text counts as
an empty one, rows are never dropped, and other columns of the input are
either ignored or passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
