"""Table, XML and delimited-file sources and sinks."""
