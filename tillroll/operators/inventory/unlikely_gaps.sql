-- Of the table "days": gaps in trading days that random sales would leave in no series at all.
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY store_id ORDER BY day) AS number FROM days
), series AS (
    SELECT item_id, store_id, count(*) AS selling_days, max(number) - min(number) + 1 AS span,
           (sum(gmv) * 1000)::HUGEINT AS mills, count(*) OVER () AS tested
    FROM numbered
    GROUP BY item_id, store_id
), gaps AS (
    SELECT item_id, store_id, this.day AS gap_start, later.day AS gap_end,
           (later.number - this.number - 1)::INT AS gap_days
    FROM numbered this
    ASOF JOIN (SELECT item_id AS item, store_id AS store, day, number FROM numbered) later
      ON item = item_id AND store = store_id AND later.day > this.day
)
SELECT gaps.*, selling_days,
       (selling_days - 1) * least(pow(1 - gap_days / (span - 2), selling_days - 2),
                                  pow(1 - (selling_days - 2) / (span - 2), gap_days)) AS chance,
       round((mills * gap_days // (span - gap_days))::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2)
           AS lost_gmv
FROM gaps JOIN series USING (item_id, store_id)
WHERE gap_days >= 3 AND chance * tested < 0.05
