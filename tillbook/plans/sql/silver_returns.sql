SELECT * FROM silver_returns
