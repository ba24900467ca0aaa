"""Sources and sinks for records and offsets. Nothing in this package overwrites a file."""
