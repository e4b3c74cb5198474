"""Raw web events: typed ingestion, the daily load of all traffic tables, and event-level reports."""
