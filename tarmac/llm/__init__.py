"""Operators that prepare text corpora for training language models.

Every module holds one operator and its job: ``mixing`` (source weights), ``simhash`` (document
fingerprints), ``chat`` (chat formatting), ``token_files`` (token-id files), ``top_products`` (exact
top-k search), ``language`` (language identification), ``packing`` (length buckets), ``near_copies``
(near-duplicate removal), ``credentials`` (secret scans), ``quality`` (quality classifier),
``repeated_lines`` (line removal), ``source_audit`` (how far sources differ) and ``ranked_search`` (exact
lexical search).
Operators take and return DataFrames; jobs take ``(spark, data_folder)``.
"""
