"""Sources: parquet or catalog tables, dated SQL templates, JDBC and COPY text."""
