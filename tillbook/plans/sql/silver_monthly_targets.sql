SELECT * FROM silver_monthly_targets
