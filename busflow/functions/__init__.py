"""Column functions shared by the models and the ingest steps."""
