"""Preparation of language-model training text: filtering, deduplication, mixing and packing.

Operators take DataFrames and return DataFrames; :mod:`ledgerloom.llm.queries` applies them to a
folder of tables. Functions that run in Python tasks travel with the job, so the executors need
this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
