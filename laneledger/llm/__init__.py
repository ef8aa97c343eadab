"""Corpus preparation for language model training: filtering, deduplication, search, tokenization and sharding.

Most operators take a DataFrame with ``doc_id`` and ``text`` (or ``url``, or ``html``) and return its rows with
output columns added, replacing any column of the same name. ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
