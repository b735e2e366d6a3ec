"""Table sources and sinks: folders, text files, JSON, JDBC and serving stores."""
