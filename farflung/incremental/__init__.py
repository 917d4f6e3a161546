"""Incrementally maintained tables.

A merge is a function ``merge(store, rows)`` that applies new rows to a store without committing. The same function
works for numbered batch loads (:func:`farflung.incremental.loads.apply_loads`) and streaming micro-batches
(:func:`farflung.streaming.runner.run_stream`), both of which commit it exactly once.
"""
