"""Sources and sinks: catalog tables, delivered files, logs, and scratch space."""
