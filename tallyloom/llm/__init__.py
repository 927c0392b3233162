"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`) and
read only those columns, so extra columns never cause name collisions. Unless documented otherwise,
null text is treated as empty, null ids are valid and sort last, duplicate rows are counted
separately, and empty input produces an empty result.
"""
