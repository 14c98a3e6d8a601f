WITH fits AS (
    SELECT product_id, count(*) AS line_count, regr_slope(quantity, discount_pct) AS slope,
           regr_intercept(quantity, discount_pct) AS intercept,
           CASE WHEN min(quantity) < max(quantity) THEN regr_r2(quantity, discount_pct)
           END AS r_squared
    FROM raw_sales
    WHERE product_id IS NOT NULL AND quantity > 0 AND discount_pct >= 0 AND discount_pct < 100
    GROUP BY product_id
    HAVING count(*) >= 10 AND count(DISTINCT discount_pct) >= 2
)
SELECT product_id, line_count, if(abs(slope) <= 1e-9, 0, slope) AS slope,
       if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
       if(r_squared <= 1e-9, 0, r_squared) AS r_squared
FROM fits
