"""Transform landed threat-feed responses into typed indicators, verdicts, campaigns and published files."""
