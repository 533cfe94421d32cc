"""Writers: keyed serving-table upserts, topics, JDBC tables and per-partition row writers."""
