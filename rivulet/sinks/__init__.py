"""Writers: keyed upsert logs, JDBC append and upsert, rolling text files,
console output and drained result tables."""
