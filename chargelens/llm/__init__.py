"""Operators that turn a raw text corpus into training data for language models.

* Filtering: ``toxicity``, ``quality``, ``credentials``.
* Deduplication: ``simhash``, ``substrings``, ``embeddings``.
* Preparation: ``html_text``, ``mixing``, ``pieces``, ``sharding``.
* ``jobs`` applies each operator to the tables in a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
