"""Text-corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over DataFrames plus what it needs:
``simhash``, ``substrings``, ``toxicity``, ``perspectives``, ``digests``,
``byte_bpe``, ``mixing``, ``url_rules``, ``personal_data`` and
``vector_search``.  ``jobs`` applies them to a folder of tables.
"""
