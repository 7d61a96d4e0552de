"""Operators that turn a web crawl into training data for language models.

Each module defines one operator, which takes and returns DataFrames. `queries` applies them to the
corpus tables. The rest of the library does not depend on this package.
"""
