"""Data sources and sinks: files, versioned tables, databases and topics."""
