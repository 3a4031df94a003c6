"""Analytics on the gold star schema: revenue, products, customers and dashboard filters."""
