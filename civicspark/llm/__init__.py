"""Preparing a text corpus for language-model training: cleaning, deduplicating, scoring, packing and archiving.

The operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

* Null text is treated as empty. Documents are never split, so each must fit in a single task's memory.
* Every input row is a separate document, even if its id is null or it duplicates another row's id or content.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
