"""Sources and sinks: message streams, table folders and catalog tables."""
