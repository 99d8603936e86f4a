"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in
callsieve depends on this package.
"""

from pyspark import cloudpickle

import callsieve

# Pickle the library by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(callsieve)
