"""Optional steps that call a language model. A model is any function that maps prompt text to response text.

Responses are treated as untrusted: they are parsed strictly and validated against the vocabulary, and an invalid
response affects only its own row.
"""
