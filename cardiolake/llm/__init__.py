"""Training-data operators: preparing large text corpora for language models.

Each module holds one operator and the query that applies it to a table:

- ``licenses``        license notices found by diagonal voting
- ``web_archive``     web archives in seekable Zstandard bundles
- ``simhash``         near-duplicate documents by fingerprint distance
- ``repeats``         exact removal of passages repeated across documents
- ``pieces``          subword encoding and decoding, giant documents in parallel chunks
- ``quality``         text quality from compression with two dictionaries
- ``chat``            conversations rebuilt from event logs and rendered for training
- ``token_files``     memory-mapped files of token ids
- ``decontamination`` documents that hold benchmark items
- ``neighbours``      approximate nearest neighbours with an inverted multi-index
- ``hard_negatives``  hard negatives for contrastive training, found with a packed R-tree
- ``odd_sketches``    near-duplicate documents by shared word shingles
- ``prefix_trie``     shared openings of conversations, and what packing them once saves
"""
