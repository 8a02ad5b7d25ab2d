"""Data sources and sinks: input tables, stored tables, trip files and topics."""
