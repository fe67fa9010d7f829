-- requires: warehouse_build
SELECT comp_priority, order_uuid, attribute_tuples, ordered_rows, requesters, latest_rows,
       order_uuid IN (SELECT order_uuid FROM both_feeds) AND attribute_tuples = 1 AND ordered_rows <= 1
           AND requesters <= 1 AND latest_rows <= 1 AS in_both_feeds
FROM folded
WHERE NOT (attribute_tuples = 1 AND ordered_rows <= 1 AND requesters <= 1 AND latest_rows <= 1)
   OR order_uuid IN (SELECT order_uuid FROM both_feeds)
