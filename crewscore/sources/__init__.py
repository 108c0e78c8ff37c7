"""Where data comes from and goes to: stored tables, landed lines, CSV, JDBC, the warehouse."""
