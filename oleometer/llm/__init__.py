"""Operators that prepare a text corpus for training language models.

- `warc`: web archives with payload deduplication.
- `licences`: licence notice detection by rare-word matching.
- `pieces`: SentencePiece encoding with subword sampling, and lossless decoding.
- `near_duplicates`: near-duplicate text clustering.
- `language_model`: log-probability scoring with a neural language model trained on the corpus.
- `decontamination`: detection of benchmark items leaked into documents.
- `language_id`: language identification.
- `neighbours`: nearest-neighbour search over embeddings by inner product.
- `quality`: a text quality classifier that needs only positive examples.
- `chat`: formatting of conversations with attachments as training text with a loss mask.

`queries` applies each operator to the tables in a data directory. The rest of oleometer does not depend on this package.
"""
