"""Table access and file formats."""
