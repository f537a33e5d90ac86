"""Operators for preparing text corpora for language-model training.

``language`` (compression language identification), ``toxicity`` (subword-bag
classifier), ``neardup`` (SimHash components), ``pii`` (format-preserving
pseudonyms), ``packing`` (sum-of-squares sequence packing), ``bpe`` (streaming
byte-pair transducer), ``urls`` (boosted trees on URL features), ``syncmers``
(closed-syncmer fingerprints), ``secrets`` (compression novelty) ``ann``
(multiprobe hashing search), ``pieces`` (SentencePiece agendas), ``manifest``
(Merkle proofs) and ``phrases`` (collocations).  Each module's operators take and return
DataFrames; its ``*_table``-style job takes ``(spark, tables_dir)``.
"""
