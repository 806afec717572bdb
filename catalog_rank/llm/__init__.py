"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``): it takes DataFrames, returns a DataFrame, and leaves
the distribution of the work to Spark. ``queries`` applies the operators to
whole stored tables with production parameters.

Words are the maximal runs of characters other than the six ASCII white-space
characters; the same words are meant by every operator that counts them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# The functions that run in tasks travel with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
