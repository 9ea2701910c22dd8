"""Sources and sinks: the table store, delivered text files, connectors and message streams."""
