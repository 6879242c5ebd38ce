"""Operators that prepare text corpora and embeddings for language model training.

Operators take a DataFrame with `doc_id` and `text` (or `vec_id` and `embedding`) and, unless documented
otherwise, preserve all input rows and columns and append result columns. A result column replaces an input
column of the same name. `queries` applies each operator to a folder of tables.
"""
