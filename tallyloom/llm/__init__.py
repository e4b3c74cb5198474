"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and the names of their id and text columns. ``queries`` applies them
to a directory of tables, and ``corpus_pipeline.py`` chains five of them. The rest of the library
does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
