"""Corpus preparation for language-model training.

Each module holds one operator on a table of texts, vectors, pages or chats
and the job that applies it to a folder of tables.
"""
