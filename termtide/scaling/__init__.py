"""Joins, rankings and running totals that tolerate skew, such as one key with a third of all rows."""
