"""Tables updated incrementally by merging batch or streaming changes.

Each batch is identified by a ``source`` and an optional increasing ``sequence``. Merges are
idempotent, so any job on these tables is safe to rerun after an interruption.
"""
