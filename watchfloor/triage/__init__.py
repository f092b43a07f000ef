"""Match incidents to approved rules, gather evidence, recommend a play and score the result.

Triage only produces recommendations. It never takes action on an account.
"""
