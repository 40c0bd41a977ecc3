"""Operators that turn a text corpus into training data for language models.

This subpackage depends on the library's shared helpers, but nothing else in the library imports it.
"""
