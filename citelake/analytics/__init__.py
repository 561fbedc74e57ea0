"""Analytics on the mirror's files, change history, articles, authors, subjects and citations."""
