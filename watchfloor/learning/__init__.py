"""Models trained on the team's historical data and run in Spark, with no external services."""
