-- The store days that each of the last three refreshes sees.
WITH seen AS MATERIALIZED (
    SELECT * FROM pos_feed, (VALUES (TIMESTAMPTZ '2025-08-31 06:00:00+00'),
                                    (TIMESTAMPTZ '2025-08-31 12:00:00+00'),
                                    (TIMESTAMPTZ '2025-09-01 06:00:00+00')) refreshes (as_of)
    WHERE load_timestamp < if(transaction_date = (as_of AT TIME ZONE 'UTC')::DATE,
                              as_of - INTERVAL 3 HOUR, as_of)
)
SELECT *, as_of - INTERVAL 3 HOUR AS data_up_to
FROM (
    (WITH pos_feed AS (FROM seen WHERE as_of = '2025-08-31 06:00:00+00')
     SELECT TIMESTAMPTZ '2025-08-31 06:00:00+00' AS as_of, * FROM ${merged_store_days})
    UNION ALL
    (WITH pos_feed AS (FROM seen WHERE as_of = '2025-08-31 12:00:00+00')
     SELECT TIMESTAMPTZ '2025-08-31 12:00:00+00', * FROM ${merged_store_days})
    UNION ALL
    (WITH pos_feed AS (FROM seen WHERE as_of = '2025-09-01 06:00:00+00')
     SELECT TIMESTAMPTZ '2025-09-01 06:00:00+00', * FROM ${merged_store_days})
)
