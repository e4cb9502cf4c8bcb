"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

from roadsieve.session import ship_with_tasks

ship_with_tasks(__name__)
