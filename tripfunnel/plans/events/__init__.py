"""Event log ingestion and cleaning."""
