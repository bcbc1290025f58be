"""bidlake: batch and streaming analytics for ad-exchange bid logs on Apache Spark.

The package turns raw comma-separated bid logs into a typed table and builds
traffic, funnel, bidding, delivery and spend reports, app-name repair, user tag
profiles, data-quality reports and device identity groups on top of it.  Every
job is a composition of DataFrame operations so that Catalyst and the adaptive
executor plan it; see README.md for the job list.
"""

__all__ = ["schema"]
