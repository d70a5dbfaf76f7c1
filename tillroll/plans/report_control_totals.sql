-- Row count and control total of each of the six reports.
SELECT report, row_count, coalesce(control, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'comp_sales', count(*), sum(gmv_anio_actual) FROM ${comp_sales}
    UNION ALL
    SELECT 'store_productivity', count(*), sum(gmv_trimestre) FROM ${store_productivity}
    UNION ALL
    SELECT 'cohort_retention', count(*), sum(cohort_size)::BIGINT FROM ${cohort_retention}
    UNION ALL
    SELECT 'vendor_gmroi', count(*), sum(gmv_total) FROM ${vendor_gmroi}
    UNION ALL
    SELECT 'stockout_gaps', count(*), sum(gmv_estimado_perdido) FROM ${stockout_gaps}
    UNION ALL
    SELECT 'promo_basket_uplift', count(*), sum(tx_con_promo)::BIGINT FROM ${promo_basket_uplift}
) reports(report, row_count, control)
