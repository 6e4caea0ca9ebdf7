"""Reusable DataFrame operators.

They take column names, so they apply to any table, and they are built from
Spark's own joins, aggregations and windows so Catalyst plans them.
"""
