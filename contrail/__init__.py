"""contrail: flight-record analytics on Apache Spark.

The package loads airline on-time records (sharded CSV) into a star schema,
lays the facts out for fast scans, reports cancellation and delay rates,
filters rows per reader, maintains a shared monthly summary with change
feeds, and keeps all of it current from streamed deliveries.

Layout:

* ``sources``   -- declared schemas, table readers, CSV line parsing.
* ``functions`` -- column expressions (exact integer parsing, measures, dates).
* ``operators`` -- reusable DataFrame operators (ranking, multiset diff,
  latest delivery, dimension joins, graph iterations, layouts).
* ``plans``     -- complete jobs and reports built from the operators.
* ``streaming`` -- Structured Streaming jobs over landed deliveries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
