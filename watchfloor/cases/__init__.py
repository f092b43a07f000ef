"""Case files and evidence that analysts use to review recommendations."""
