"""Column expressions: document access, citation fields, dates, identifiers and text."""
