"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, edge cases are handled as follows:

* Null text is treated as an empty string. Long texts are never truncated.
* Each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
* Extra columns may have any name and value. Reports drop them; filters preserve them.
* Empty input produces an empty result with the usual schema.
"""
