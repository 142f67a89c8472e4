"""Operators for preparing language model training data from raw text.

Operators take a DataFrame of documents with `doc_id` and `text`, plus `lang` or `source` where documented.
Unless stated otherwise: null text is treated as empty, text is never truncated, each input row is processed
independently even if its id is null or duplicated, empty input produces empty output, and extra columns are
ignored or passed through regardless of their names.
"""
