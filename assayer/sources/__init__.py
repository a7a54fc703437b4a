"""Where rows come from: catalogs of tables, CSV uploads, JDBC, rule files."""
