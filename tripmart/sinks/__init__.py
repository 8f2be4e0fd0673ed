"""Writers: replaced, appended and partitioned tables, file conversion and landing, JDBC."""
