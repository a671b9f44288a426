"""Prepare a text corpus for language-model training: filter, deduplicate, redact, mix, tokenize and pack it.

Operators read `doc_id` and `text`, and some read `source`. All other columns are ignored or passed through unchanged,
regardless of name. Null text is treated as an empty string. Nothing else in the library depends on this subpackage.
"""
