"""Jobs and queries composed from the operators, with their SQL twins."""
