"""PII detection and masking using fixed patterns, plus a character-level BiLSTM-CRF for cases the patterns miss."""
