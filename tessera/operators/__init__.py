"""Query operators over loaded tables."""
