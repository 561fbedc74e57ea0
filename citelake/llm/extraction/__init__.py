"""Main text extraction from web pages using boosted trees over DOM nodes. See ``extractor`` for the entry points."""
