"""DataFrame operators: pipeline stages from XML files to published tables, and skew-resistant building blocks."""
