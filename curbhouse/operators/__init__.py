"""Business queries, implemented as functions from a :class:`~curbhouse.Warehouse` to a DataFrame.

Operators accept raw tables: duplicate rows count once, every column except a table's id is
nullable, and foreign keys may be orphaned. An id is *known* if it exists in its own table. Trucks,
employees and menu items have one row per id; customers, orders and lots that share an id are exact
duplicates.
"""
