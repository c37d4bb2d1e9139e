"""Operators that prepare text corpora for language-model training.

Every module here takes plain DataFrames (``documents``, ``pages``,
``embeddings``) and returns DataFrames; nothing outside this folder imports
it."""
