"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each Python task,
so executors need only the third-party libraries of the ``llm`` extra.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
