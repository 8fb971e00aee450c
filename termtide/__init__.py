"""Term-relevance models for mailboxes, built with Spark.

Mail is decoded, cleaned and appended to a corpus. Hashed TF-IDF weights are then summed over a
window of documents to produce a model that scores every term.
"""

import sys

from pyspark import cloudpickle

from termtide.settings import CleaningRules, ModelSettings

__all__ = ["CleaningRules", "ModelSettings"]

# Pickle the Python helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
