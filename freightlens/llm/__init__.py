"""Preparation of text corpora for language-model training: language, quality, duplicates, licences, mixing, packing.

Every module holds one operator from DataFrame to DataFrame; `queries` applies them to the standard tables
``documents``, ``embeddings`` and ``pages``. Functions that run inside tasks are shipped with the task, so executors
need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
