"""Column expressions: key and file-name parsing, typed casts and read bounds."""
