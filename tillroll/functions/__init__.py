"""Column expressions: text, money, dates and strict record parsing."""
