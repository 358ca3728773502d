"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of documents or pages and works
for any table with the named columns; ``jobs`` applies them to a corpus folder.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with the job,
# so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
