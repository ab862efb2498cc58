"""Reports on sales, orders, customers, accounts and prices.

Each report builds only the mart stages its metrics depend on. Lookup joins can duplicate lines,
so reports count distinct IDs.
"""
