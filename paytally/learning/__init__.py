"""Machine learning jobs trained on past files and audits, for cases the fixed rules don't cover."""
