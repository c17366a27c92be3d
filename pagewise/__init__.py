"""pagewise: paged REST/JSON ingestion and analytics on Spark.

The package reads paginated, token-protected JSON APIs into Spark tables
(``pagewise.sources``), turns response bodies into typed record tables
(``pagewise.operators``) and runs the landing and reporting jobs over the
captured API traffic (``pagewise.plans``, ``pagewise.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
