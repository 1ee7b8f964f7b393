"""Text corpus preparation for language model training.

The operators take DataFrames with `doc_id` and `text` columns. Other input columns are ignored, so
they cannot collide with intermediate columns. Null text is treated as an empty string unless an
operator documents otherwise. Nothing else in the library imports this package.
"""
