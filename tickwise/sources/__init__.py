"""Sources and sinks: landed tables, stored tables and CSV files."""
