"""Reading line tables and text files; writing space-separated text."""
