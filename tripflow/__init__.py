"""Origin-destination trip analytics on Apache Spark."""
