"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs``
applies the operators to a folder of tables and shapes their results.
"""
