"""Column builders: cleaning masks, exact rounding, calendar parts and load bands."""
