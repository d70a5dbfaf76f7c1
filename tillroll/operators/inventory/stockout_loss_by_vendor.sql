-- Vendors ranked by the sales lost in the gaps of their items.
SELECT *, (rank() OVER (ORDER BY lost_gmv DESC))::INT AS loss_rank
FROM (
    SELECT vendor_id, count(*) AS gaps, sum(gap_days)::BIGINT AS gap_days,
           coalesce(sum(gmv_estimado_perdido), 0) AS lost_gmv
    FROM ${stockout_gaps} JOIN products USING (item_id)
    GROUP BY vendor_id
)
