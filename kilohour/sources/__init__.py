"""Sources and sinks: input tables, CSV files, stored tables, the catalog and JDBC databases."""
