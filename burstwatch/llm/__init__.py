"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They all
handle edge cases as follows, and each module documents the effect on its own output:

* Null text is treated as empty, and long text is never truncated.
* IDs may be null or duplicated. Reports return one row per input row, and identical rows get
  identical results.
* Reports ignore all other columns. Filters pass them through unchanged, regardless of their names.
* Empty input produces empty output.
"""
