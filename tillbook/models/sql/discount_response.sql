SELECT
    product_category, channel,
    count(*) AS lines,
    if(count(DISTINCT units) > 1, regr_slope(ln(units), discount_pct), 0) AS slope,
    regr_intercept(ln(units), discount_pct) AS intercept,
    if(count(DISTINCT units) > 1, regr_r2(ln(units), discount_pct), NULL) AS r_squared
FROM fact_sales
GROUP BY ALL
HAVING lines >= 30 AND count(DISTINCT discount_pct) >= 2
