"""Text corpus preprocessing for language model training.

==================== ==========================================================================
``html_extraction``  Web page text extraction using a min-cut between content and boilerplate
``url_filter``       URL allowlists and blocklists using a Bloom filter cascade
``toxicity``         Toxicity classification using positive-unlabelled learning
``secret_scan``      Credential detection using patterns and token efficiency
``simhash``          Near-duplicate text detection using fingerprints and Golay-code fuzzy keys
``embedding_dedup``  Vector deduplication using random-hyperplane LSH and exact cosines
``top_k``            Exact inner-product search on a bit-sliced index
``byte_bpe``         Byte-level BPE encoding and decoding
``token_store``      Token id storage in grammar-compressed shards with random access
``packing``          Document packing into fixed-capacity sequences
``collocations``     Collocation mining, with phrases counted by multikey quicksort of suffixes
``whitening``        Embedding decorrelation using pivoted Cholesky and Jacobi methods
``quality_rules``    Quality filters with false rejection rates bounded by exact binomial tests
==================== ==========================================================================

``queries`` applies each module to the tables in a data directory. The subpackage is optional: it
requires the ``llm`` extra, and nothing else in the library imports it.
"""
