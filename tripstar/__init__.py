"""A trip data warehouse on Spark: star schema ingestion, maintenance, validation and reporting."""
