"""Data sources and sinks: table schemas, CSV files, the data lake and the warehouse."""
