"""Text corpus preparation for language models: extract, filter, deduplicate, search, tokenize.

The operators take DataFrames with `doc_id` and `text`, and `queries` applies them to stored
tables. Nothing else in the library depends on this subpackage.
"""
