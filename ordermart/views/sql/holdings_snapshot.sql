SELECT * FROM $live_holdings
