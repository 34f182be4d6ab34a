WITH RECURSIVE held(member, value) AS (
    SELECT DISTINCT customers_id, regexp_replace(customers_nip, '[^0-9]', '', 'g') AS tax_id
    FROM shop_orders
    WHERE customers_id IS NOT NULL AND length(tax_id) = 10
), reached(member, root) AS (
    SELECT member, member FROM held
    UNION
    SELECT b.member, r.root
    FROM reached r JOIN held a USING (member) JOIN held b USING (value)
    WHERE b.member > r.root
), members AS (
    SELECT member, min(root) AS group_id FROM reached GROUP BY member
), sizes AS (
    SELECT group_id, count(DISTINCT member) AS n_customers, count(DISTINCT value) AS n_tax_ids
    FROM members JOIN held USING (member)
    GROUP BY group_id
)
SELECT member AS customers_id, group_id, n_customers, n_tax_ids
FROM members JOIN sizes USING (group_id)
