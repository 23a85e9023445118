"""The bronze, silver and gold tables and the metrics derived from them."""
