"""Upserts into the central table, using the newest-wins or preserve-content policy.

Both policies are defined row by row but computed by aggregation. The effect of a key's incoming
rows on a record depends on only a few of them: the first, the last and the newest. These form
the key's *digest* and are selected with standard aggregates, which reduce a hot key before the
shuffle and also work on streams.

A merge returns *changes*: only the inserted or updated records, in their final state. Inserts
have a null `id` and are identified by their `slot` until ids are assigned.
"""
