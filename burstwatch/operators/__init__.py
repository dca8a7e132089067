"""DataFrame transformations.

Unless documented otherwise, *events* have the host in ``ip`` and epoch milliseconds in
``event_time``. Null ``ip`` values are treated as a single host, duplicate rows all count, and rows
with a null ``event_time`` are skipped.
"""
