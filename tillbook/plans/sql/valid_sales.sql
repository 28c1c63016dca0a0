SELECT * EXCLUDE (sent, valid) FROM judged_sales WHERE valid
