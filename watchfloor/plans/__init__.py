"""Action plans: the JSON list of steps that tells triage what to do once a rule matches.

A step is ``{"action": ..., "args": {...}, "when": ...}``. An argument may reference an incident field, as in
``$incident.account_id``. ``when`` is informational and never evaluated. All operations here are array
expressions over a single rule's row, so they need no shuffle and a malformed plan cannot affect other plans.
"""
