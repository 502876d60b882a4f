"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator and the job that applies it to a table:
``exact_copies``, ``packing``, ``mixing``, ``token_counts``, ``repeats``,
``toxicity``, ``warc``, ``vector_links``, ``shingle_join``, ``language``,
``secret_scan``, ``hard_negatives`` and ``centroids``.
"""
