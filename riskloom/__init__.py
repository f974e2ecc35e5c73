"""riskloom: company risk-event analytics on Apache Spark.

Raw incident reports arrive as landed CSV lines and as pages of a paged JSON
feed.  The package turns them into validated, deduplicated and scored events,
rolls the scores up into per-company risk levels and profiles, and answers
company and event lookups.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
