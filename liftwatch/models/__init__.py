"""Models fitted to the logs. Spark aggregates the data into small summaries; fitted values are returned as columns."""
