"""Corpus preparation for language-model training: filtering, deduplication, pseudonymization, counting and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They process texts of any length without
truncation, treat null text as empty, and return an empty result for empty input. Other input columns never affect the
result. If an operator passes them through, result columns replace any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
