"""Column-level functions: classification of charges and person identity."""
