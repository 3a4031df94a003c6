"""Cost of goods: import prices as of the sale date, and landed costs from the import ledger."""
