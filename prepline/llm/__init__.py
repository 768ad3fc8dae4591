"""Preparation of text corpora for language-model training.

Each module holds one operator on a ``documents`` table (doc_id, text, ...), an
``embeddings`` table or conversations, plus a job ``fn(spark, data_dir)`` that applies it to whole tables:

  quality      weakly supervised quality probability from voting rules
  token_files  token ids in word-aligned Simple-8b files
  simhash      near-duplicate groups by SimHash and Hamming distance
  mixing       source mixing to target weights by hash thresholds
  licenses     licence detection by a positional rare-word index
  neighbours   approximate nearest neighbours by stable projections
  packing      order-preserving packing of token sequences
  credentials  secret detection with a random forest
  toxicity     toxic spans by a conditional random field
  passages     removal of long repeated passages
  vector_codes compression of vectors with learnt codebooks
  chat         conversations of many layouts in one training format
  manifest     Merkle digest of a dataset, with proofs for its rows

Functions that run inside tasks are sent to the executors by value, so executors need
only the third-party packages, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
