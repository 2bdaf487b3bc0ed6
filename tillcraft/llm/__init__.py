"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with a bigint ``doc_id`` and a string ``text``; :mod:`tillcraft.llm.queries` applies them
to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its third-party dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
