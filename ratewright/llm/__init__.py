"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with `doc_id` and `text` columns. Reports select only
the columns they need, so extra columns cannot cause name collisions. Filters preserve all input
columns. Nothing else in the library depends on this package.
"""
