"""Operators that prepare a text corpus for training a language model.

Per-document operators are column expressions, so they add no shuffle and cannot collide with the
caller's column names. All other operators take and return DataFrames.
"""

from wattmill.session import register_pickle_by_value

register_pickle_by_value(__name__)
