"""Text corpus preparation for language model training: scanning, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. There
are two kinds. Annotation operators return the input rows plus one output column named by the
caller. Reporting operators return a new table and read no other input columns. Both work regardless
of how any extra columns are named.

Nothing else in the library depends on this package.
"""
