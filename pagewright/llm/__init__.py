"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the stored tables of a data folder.
"""
