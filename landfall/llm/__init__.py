"""Operators for preparing text corpora: language, contamination, scoring,
personal data, toxicity, near duplicates, tokenisation, sharding and vector
search. Each module holds one operator; ``queries`` applies them to the
corpus tables with their production settings.

Their functions travel to the executors by value, so the package has to be
installed only where the session starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
