"""Operators that prepare a text corpus for training language models.

Each operator reads only the specified columns, avoiding name collisions with its internal ones. Operators
that compare documents first apply ``frames.deduplicate_by_id``; the rest process each row
independently. Intermediate tables are written to shared storage, so jobs tolerate executor loss.
"""

from skytill.session import register_pickle_by_value

register_pickle_by_value(__name__)
