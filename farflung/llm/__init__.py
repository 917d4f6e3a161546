"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and return a DataFrame. Annotating
operators preserve all input rows and columns, but overwrite any input column named like an output column. Ids may be
null or duplicated. Nothing else in the library depends on this package.
"""
