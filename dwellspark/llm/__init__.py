"""Operators that prepare text for training language models.

Each module holds one operator on a `documents` table (doc_id, text, ...) or a `pages` table;
`queries` applies them to a folder of tables. Their Python kernels are shipped to the executors
by value, so executors need the third-party packages only, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
