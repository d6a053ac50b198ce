"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

``queries`` applies each operator to a directory of Parquet tables. The rest of the library does not depend on it.
"""
