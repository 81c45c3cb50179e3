"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame of documents, conversations or vectors. Tables
have the columns `documents(doc_id, text, lang, source, n_chars)`, `conversations(conv_id,
turn, role, text)`, `labels(doc_id, quality, toxic)` and `embeddings(vec_id, embedding)`.

Functions that run in Python workers are shipped by value, so executors need no copy of this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
