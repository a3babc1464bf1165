"""Reading tables, numbered text lines and JDBC sources; text and versioned sinks."""
