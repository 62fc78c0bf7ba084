"""Table loading, export-line parsing, lab ingestion and sinks."""
