"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented
otherwise, each returns one row per input row, with the input columns plus its output columns. An
output column overwrites an input column of the same name. Null text is treated as an empty string.
"""
