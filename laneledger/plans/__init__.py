"""Queries and jobs, each a function of a session and the place of the source tables.

Every area is a package with the functions in ``queries.py``. Beside them lies one ``.sql`` file per
query that states the same result independently; see ``laneledger.plans.sql``.
"""
