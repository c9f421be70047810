"""lectern: document ingestion and vector retrieval as Spark jobs.

Files are parsed into labelled items, body text is split into overlapping
chunks, chunks get ids, metadata and embeddings, every run is appended to a
date-partitioned history table, the newest row per chunk id is merged into a
vector collection, and questions are answered with their nearest chunks.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors need
# no installed copy of it (the session may be created anywhere).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
