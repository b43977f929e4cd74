"""Jobs that write data: loads, refreshes, merges and reports.

Each job publishes to a :class:`~curbhouse.sources.store.Store`, so it can be interrupted at any
point and rerun without leaving partial or duplicate data.
"""
