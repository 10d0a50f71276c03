"""adtrail: Spark jobs for used-car classified ads.

Landed listing observations ("cards") are parsed into typed columns, checked,
and published as a raw table, a main table and side tables, in batch or as a
stream.  Stored listing and search pages are turned into cards and links, and
an ad registry (ads, ad groups, archive, run ledger) is maintained as tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
