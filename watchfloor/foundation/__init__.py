"""Set up a tenant: load its tables from CSV and publish them in the Spark catalog with governance policies applied."""
