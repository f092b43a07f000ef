"""Table definitions, file formats and the warehouse that jobs read from and write to."""
