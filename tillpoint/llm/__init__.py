"""Operators that prepare text for training language models.

Each module holds one operator with its own interface. ``corpus_queries`` applies them to
the ``documents`` table of a folder, and ``corpus_pipeline`` at the top of the repository
chains five of them.
"""
