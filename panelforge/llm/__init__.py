"""Operators that prepare a text corpus for training a language model."""
