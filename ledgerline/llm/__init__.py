"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to a folder
of Parquet tables. Rules shared by all of them: a null text counts as empty, rows with a null id
are kept by filters and take no part in matches, extra input columns are ignored or passed through
untouched, and an empty table gives an empty result with the usual columns.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
