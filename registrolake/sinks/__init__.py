"""Writers: month-partitioned append, append-if-absent, checked loads, JDBC append."""
