"""Writers: gzip CSV snapshot objects and JDBC tables."""
