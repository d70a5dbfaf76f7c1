-- Weekly totals of each region of each country, against the calendar week before.
WITH store_weeks AS (
    SELECT country, region, date_trunc('week', transaction_date)::DATE AS week_start,
           store_id, size_sqm,
           count(*) AS visits, count(*) FILTER (loyalty_card) AS cards, sum(total_amount) AS taken
    FROM ${valid_sales} JOIN stores USING (store_id)
    GROUP BY ALL
), whole_weeks AS (
    SELECT week_start FROM store_weeks
    WHERE week_start >= (SELECT min(transaction_date) FROM ${valid_sales})
      AND week_start + 6 <= (SELECT max(transaction_date) FROM ${valid_sales})
)
SELECT country, region, week_start,
       count(*) AS selling_stores,
       sum(visits)::BIGINT AS receipts,
       sum(taken) AS gmv,
       sum(taken)::DOUBLE / sum(visits) AS avg_ticket,
       100 * sum(cards) / sum(visits) AS loyalty_pct,
       (sum(taken) FILTER (size_sqm > 0))::DOUBLE / sum(size_sqm) FILTER (size_sqm > 0)
           AS gmv_per_sqm,
       week_start IN (FROM whole_weeks) AS is_whole_week,
       100 * sum(taken)::DOUBLE / (SELECT sum(taken)::DOUBLE FROM store_weeks earlier
                                   WHERE earlier.country IS NOT DISTINCT FROM this.country
                                     AND earlier.region IS NOT DISTINCT FROM this.region
                                     AND earlier.week_start = this.week_start - 7
                                     AND earlier.week_start IN (FROM whole_weeks)
                                     AND this.week_start IN (FROM whole_weeks)) - 100
           AS growth_pct
FROM store_weeks this
GROUP BY country, region, week_start
