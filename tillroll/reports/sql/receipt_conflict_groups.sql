WITH RECURSIVE held(member, value) AS (
    SELECT orders_id, receipts_nr FROM shop_receipts WHERE receipts_nr <> ''
    UNION
    SELECT orders_id, nodoc FROM printer_results
    WHERE status = 2 AND nodoc <> '' AND orders_id IS NOT NULL
), reached(member, root) AS (
    SELECT member, member FROM held
    UNION
    SELECT b.member, r.root
    FROM reached r JOIN held a USING (member) JOIN held b USING (value)
    WHERE b.member > r.root
), members AS (
    SELECT member, min(root) AS group_id FROM reached GROUP BY member
), sizes AS (
    SELECT group_id, count(DISTINCT member) AS n_orders, count(DISTINCT value) AS n_numbers
    FROM members JOIN held USING (member)
    GROUP BY group_id
)
SELECT member AS orders_id, group_id, n_orders, n_numbers
FROM members JOIN sizes USING (group_id)
WHERE n_orders > 1
