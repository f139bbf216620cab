"""Operators that turn a raw text corpus into training data for language models.

``secret_scan``      credential detection by pattern and estimated guessing cost
``html_extraction``  main content extraction from web pages
``sharding``         deterministic shuffling into shards of equal row count
``token_files``      bit-packed token ids with random access
``near_duplicates``  near-duplicate clustering by TF-IDF shingle similarity
``language_id``      language identification with per-language shares
``exact_search``     exact maximum inner product search
``piece_encoding``   SentencePiece encoding, including texts too large for one task
``decontamination``  detection and removal of benchmark passages
``repeated_spans``   detection of long repeated byte strings

``queries`` applies each operator to the tables in a data folder. Nothing else in the library
imports this subpackage.

All operators treat null text as an empty string. Operators that add columns preserve all rows,
including duplicates, and all other columns; an existing column with the same name is overwritten.
"""
