"""Reading inputs: named sources, CSV seeds and JDBC tables."""
