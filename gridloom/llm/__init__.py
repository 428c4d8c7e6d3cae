"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents and the names of its id and text columns. Nothing else in the library
depends on this subpackage. Its Python functions are pickled by value and shipped with each task, so executors need
the dependencies of the ``llm`` extra but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
