"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents (``doc_id`` bigint, ``text`` string, any other columns) or embeddings
and return its rows with result columns added. All operators follow these rules:

* A result column replaces an input column of the same name. All other input columns pass through unchanged.
* Each row is treated as a separate document, even if its id is null or duplicated. Where order matters, null ids
  sort last, and ties between equal ids are broken by row content.
* Empty input produces an empty result with the full output schema.
* Texts are processed in full. A task needs memory for its batch of rows plus tens of bytes per byte of its
  longest text.

No other part of the library imports this package.
"""
