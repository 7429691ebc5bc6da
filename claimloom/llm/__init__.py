"""Text corpus preparation for language model training.

The operators clean, deduplicate, scan, mix, tokenise and search tables of documents, pages and
vectors. Each takes DataFrames and reads only the columns listed in its docstring, so extra columns
are ignored regardless of their names. The rest of the library does not depend on this package.
"""
