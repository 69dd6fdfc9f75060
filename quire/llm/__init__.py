"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own general interface; ``jobs`` wires
them to the tables ``documents``, ``pages`` and ``embeddings``.
"""
