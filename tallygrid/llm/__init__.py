"""Prepare a text corpus for training language models: clean, deduplicate, score, mix and shard.

Operators take a DataFrame with a bigint `doc_id` and a string `text`. The rest of the library
does not depend on this package.
"""
