"""Data governance and access control: column masks, classification tags, safe views and data quality audits."""
