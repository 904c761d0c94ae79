"""Operators that turn a crawl into language-model training data.

Each module holds one operator with its own general interface; the rest of the
library does not depend on this subpackage.
"""
