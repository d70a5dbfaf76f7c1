-- The three store KPIs that rest on a receipt's amount.
SELECT kpi_no, store_id, period_start, kpi_value, target_status
FROM (
    SELECT 1 AS kpi_no, * FROM ${kpi_gmv_per_sqm}
    UNION ALL BY NAME
    SELECT 2 AS kpi_no, * FROM ${kpi_comp_growth} WHERE grain = 'month'
    UNION ALL BY NAME
    SELECT 3 AS kpi_no, * FROM ${kpi_average_ticket} WHERE grain = 'day'
)
