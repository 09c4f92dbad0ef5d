"""Sources and sinks: table IO, mart storage, document export and event files."""
