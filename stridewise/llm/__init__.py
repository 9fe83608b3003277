"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents. Operators append a
column (usually a struct) to the rows they get, so every other column passes
through, and treat a NULL text as an empty one.
"""

from stridewise.session import ship_by_value

ship_by_value(__name__)
