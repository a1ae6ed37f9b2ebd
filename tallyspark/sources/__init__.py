"""Sources: table readers, declared schemas and the CSV extract reader."""
