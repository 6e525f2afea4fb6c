"""Creator scoring on Spark.

Scores social-media creators from periodic snapshots of profiles, posts, follower
flows and shop sales: cleans and joins the feeds, fills hidden counts, computes
posting activity, follower growth, loyalty, post efficiency, post popularity and
advertising efficiency, and scales each metric from 1 to 5 among creators of the
same category and audience size.

Every step is a DataFrame -> DataFrame function built from native Spark
expressions, so Catalyst can prune columns, push filters to the Parquet scan and
pick join strategies at run time.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "sinks", "session", "schemas"]
