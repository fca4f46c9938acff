"""Column expressions: parsing of numbers, dates, text and coordinates."""
