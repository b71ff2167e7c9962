"""Text operators for preparing language-model training data.

Every operator takes a DataFrame with the columns it names (``doc_id``,
``text``, ``lang``, ``source``), selects only those and ignores any others, so
extra columns can have any name. A null text counts as an empty one.
"""
