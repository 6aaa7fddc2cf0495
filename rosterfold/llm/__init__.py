"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Operators that add
columns overwrite existing columns of the same name and leave all others unchanged. The rest of the
library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
