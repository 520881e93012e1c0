"""Jobs that operate on stored tables.

A plan is a function that takes a ``Transaction`` and adds writes to it. Run one with
``warehouse.apply(name, plan, *arguments)``, which commits its writes exactly once; call several
plans from one function to combine them into a single transaction.
"""
