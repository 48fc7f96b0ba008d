"""Column expressions: parsing, normalisation, text, calendar and rule votes."""
