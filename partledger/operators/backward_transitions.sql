-- requires: status_timeline
, ranked AS (
    SELECT *, CASE status WHEN 'PENDING' THEN 0 WHEN 'ORDERED' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'RECEIVED' THEN 3 END AS rk
    FROM status_timeline
),
prior AS (
    SELECT a.comp_priority, a.order_uuid, a.status, a.valid_from, a.rk,
           (SELECT max(b.rk) FROM ranked b
            WHERE b.comp_priority = a.comp_priority AND b.order_uuid = a.order_uuid AND b.valid_from < a.valid_from) AS prk
    FROM ranked a WHERE a.rk IS NOT NULL
)
SELECT comp_priority, order_uuid, status, valid_from AS status_date,
       CASE prk WHEN 0 THEN 'PENDING' WHEN 1 THEN 'ORDERED' WHEN 2 THEN 'SHIPPED' WHEN 3 THEN 'RECEIVED' END AS prior_status
FROM prior WHERE rk < prk
