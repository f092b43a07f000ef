"""Account, threat and timeline reports for security and support teams."""
