"""Sources and sinks: HTTP, JSON, delimited text, JDBC, and the lake's datasets and catalog."""
