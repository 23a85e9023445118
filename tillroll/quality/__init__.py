"""Data quality: the blocking quality gate, expectation suites, validation reports and column profiles."""
