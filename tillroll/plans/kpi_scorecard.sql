-- The eight KPIs in one table, with the dashboard's labels.
SELECT kpi_no, scope, coalesce(scope_id, store_id, vendor_id, category) AS scope_id,
       period_start, kpi_value, target_status, data_alert,
       CASE WHEN kpi_no IN (1, 2, 6) THEN 'Productividad de tienda'
            WHEN kpi_no IN (3, 4, 7) THEN 'Experiencia del cliente'
            ELSE 'Desempeño de proveedor' END AS kpi_dimension,
       CASE WHEN kpi_no IN (4, 6) THEN 'Leading'
            WHEN kpi_no IN (5, 8) THEN 'Compuesto'
            ELSE 'Resultado' END AS kpi_type,
       CASE WHEN kpi_no IN (1, 6, 7) THEN 'Semanal'
            WHEN kpi_no IN (2, 4, 8) THEN 'Mensual'
            WHEN kpi_no = 3 THEN 'Diario'
            ELSE 'Trimestral' END AS frequency
FROM (
    SELECT 1 AS kpi_no, 'store' AS scope, * FROM ${kpi_gmv_per_sqm}
    UNION ALL BY NAME
    SELECT 2 AS kpi_no, 'store' AS scope, * FROM ${kpi_comp_growth} WHERE grain = 'month'
    UNION ALL BY NAME
    SELECT 3 AS kpi_no, 'store' AS scope, * FROM ${kpi_average_ticket} WHERE grain = 'day'
    UNION ALL BY NAME
    SELECT 4 AS kpi_no, 'chain' AS scope, * FROM ${kpi_loyalty_retention}
    UNION ALL BY NAME
    SELECT 5 AS kpi_no, 'vendor' AS scope, * FROM ${kpi_vendor_gmroi}
    UNION ALL BY NAME
    SELECT 6 AS kpi_no, 'store' AS scope, * FROM ${kpi_stockout_rate}
    UNION ALL BY NAME
    SELECT 7 AS kpi_no, * FROM ${kpi_loyalty_penetration}
    UNION ALL BY NAME
    SELECT 8 AS kpi_no, 'category' AS scope, * FROM ${kpi_category_margin}
)
