"""Operators for preparing text, page and embedding corpora for training language models.

Each module holds one operator; :mod:`quire.llm.queries` applies them to whole tables. Nothing
outside this subpackage imports it.
"""
