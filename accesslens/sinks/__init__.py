"""Where results go: tables (catalog or path), JDBC, or an HTTP insert endpoint."""
