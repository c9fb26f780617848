"""Prepare a text corpus for language-model training: filter, deduplicate, score, pack and shard.

Every operator takes documents as a DataFrame with an integer ``doc_id`` and a ``text`` column.
Other columns are ignored or passed through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
