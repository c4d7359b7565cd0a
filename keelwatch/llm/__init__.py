"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` and return one row per
input row, so duplicate rows are preserved and empty input produces empty output. Null text is treated
as empty. Other columns are never read, so their names cannot collide with output columns.
"""
