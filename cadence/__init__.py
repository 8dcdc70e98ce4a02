"""Software-delivery analytics on Apache Spark.

The package turns the tables of a deployment-tracking database (application
versions, environments, deployments, components and name/value quality
metrics) into three reports, computed for every scope in one Spark job:

* deployment frequency per family, version, environment and month;
* lead time from a version's creation to its latest deployment per environment;
* a compliance scorecard per version and component, with ratings.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scans and
plans partial aggregation before each shuffle.
"""

from cadence.sources.tables import DeliveryTables, load_tables

__all__ = ["DeliveryTables", "load_tables"]
