"""Sources and sinks: the text extracts, the stored warehouse and JDBC."""
