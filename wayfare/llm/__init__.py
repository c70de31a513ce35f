"""Operators for preparing language-model training data.

Each module holds one operator and the job that applies it to stored tables:
near-duplicate search, language identification, URL filtering, toxicity and
quality scoring, line deduplication, benchmark decontamination, source mixing,
n-gram scoring, importance resampling, main-text extraction and hard-negative
mining. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with their code, so the
# executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
