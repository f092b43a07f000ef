"""Mine a small runbook of rules from past investigations and submit the rules for human review."""
