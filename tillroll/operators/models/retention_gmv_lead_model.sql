-- Least-squares line of next month's store growth on this month's retention, by format.
WITH months AS (
    SELECT store_id, format, date_trunc('month', transaction_date) AS month,
           (sum(total_amount) * 100)::HUGEINT AS cents,
           list(DISTINCT customer_id)
               FILTER (loyalty_card AND customer_id NOT IN ('', 'CUST_00000')) AS members
    FROM ${valid_sales} JOIN stores USING (store_id)
    GROUP BY ALL
), observations AS (
    SELECT this.format,
           100 * coalesce(len(list_intersect(earlier.members, this.members)), 0)
               / len(earlier.members) AS x,
           100 * (later.cents - this.cents) / this.cents AS y
    FROM months this
    JOIN months earlier
      ON earlier.store_id = this.store_id AND earlier.month = this.month - INTERVAL 1 MONTH
    JOIN months later
      ON later.store_id = this.store_id AND later.month = this.month + INTERVAL 1 MONTH
    WHERE len(earlier.members) > 0
)
SELECT format, count(*) AS observations,
       if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
FROM observations
GROUP BY format
