"""Operators that prepare text for training language models.

Each module holds one operator with a general DataFrame interface and, at its
end, the job that applies it to the tables of a table folder: ``documents``,
``labels``, ``pages``, ``conversations`` and ``embeddings``.
"""
