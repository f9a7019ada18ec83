"""Layer pipelines: CSV to staging, database to bronze, bronze to silver, silver to gold."""
