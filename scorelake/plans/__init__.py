"""Pipeline steps shared by all sports: ingest, load, transform and refresh."""
