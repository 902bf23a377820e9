"""Table schemas, warehouse readers, the CSV upload validator and table storage."""
