"""Prepare text for language-model training: filter, deduplicate, decontaminate, mix and shard.

The operators take a DataFrame of documents with a ``text`` column and, where documents are
compared, an integer ``doc_id``. Other columns pass through unchanged, unless overwritten by a
result column of the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code with each job so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
