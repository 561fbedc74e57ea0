"""Weakly supervised toxicity scoring (Ratner et al., "Data Programming", 2016). The entry point is ``classifier``."""
