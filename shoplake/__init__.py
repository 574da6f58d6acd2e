"""shoplake: e-commerce clickstream analytics on Spark.

Raw view / cart / purchase logs are landed in a Bronze layer, cleaned and
deduplicated into Silver behind a quality gate, and summarized into Gold
tables (funnel, daily and hourly trends, brand / category / product
performance, sessions, cohorts and RFM segments).  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans and distributes the work.
"""

__all__ = ["schema", "session", "sources", "functions", "operators", "plans", "streaming"]
