"""Prepare a text corpus for training language models: filter, deduplicate, mix and encode it.

Every document operator takes a DataFrame with an integer `doc_id` and a string `text`. The
following rules apply to all of them; see each operator's docstring for additional rules:

- Each row is a document. Duplicate rows count as separate copies of the same text.
- Documents are ordered by `doc_id`, nulls last. Ties are broken by a hash of the text.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Other columns pass through, but are overwritten if they share a name with an output column.
- Empty input produces an empty result with the usual output schema.
"""
