"""Training-data preparation: deduplication, filtering, mixing, packing and formats for text corpora.

Every operator takes a table of documents and returns a DataFrame; nothing else
in the library depends on this subpackage.
"""
