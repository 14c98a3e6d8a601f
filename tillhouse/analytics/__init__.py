"""Revenue and customer reports computed directly from the raw tables.

They include the same orders and sales lines as the star schema, so totals reconcile with the marts.
"""
