"""Sources and sinks. Paths may be on any file system that Spark is configured to access."""
