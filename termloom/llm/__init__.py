"""Operators that prepare a text corpus for training language models. Nothing else in termloom depends on them."""
