"""Operators that prepare text for training language models: formatting, encoding, scoring,
filtering, de-duplication, search, packing and sharding of document tables.

Each module holds one operator with its own general interface; :mod:`shelfwise.llm.jobs`
applies them to the tables of a source folder.
"""
