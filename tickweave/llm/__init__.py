"""Training data preparation for text and embeddings: filtering, deduplication, search, mixing and packing.

Each operator is defined in its own module and takes DataFrames. `jobs` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
