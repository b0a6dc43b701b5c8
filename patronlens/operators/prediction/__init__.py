"""Rating prediction.

A predictor takes training ratings and ``pairs`` with ``user_id`` and ``business_id``. It drops pairs
with a null id, preserves all other rows and their columns, and adds a ``prediction`` column.
"""
