"""Operators that prepare text for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``) and a thin query that applies it to the whole table.
Operators never gather all documents in one place: text stays in its partition
or moves once, and groups are reduced before they are shuffled.
"""
