-- Each buyer's household or ring of accounts, with its size and revenue.
-- uses: orders_valid
WITH RECURSIVE visits AS (
    SELECT ip_num, buyer FROM orders_valid
    GROUP BY ip_num, buyer
    QUALIFY count(*) OVER (PARTITION BY ip_num) <= 20
), links AS (
    SELECT DISTINCT one.buyer AS a, other.buyer AS b FROM visits one JOIN visits other USING (ip_num)
), reachable (buyer, other) AS (
    SELECT DISTINCT buyer, buyer FROM orders_valid
    UNION
    SELECT buyer, b FROM reachable JOIN links ON other = a
), members AS (
    SELECT buyer, min(other) AS group_id FROM reachable GROUP BY buyer
), groups AS (
    SELECT group_id, count(DISTINCT buyer) AS group_buyers, sum(fee)::DECIMAL(28, 4) AS group_amount
    FROM orders_valid JOIN members USING (buyer)
    GROUP BY group_id
)
SELECT buyer, group_id, group_buyers, group_amount FROM members JOIN groups USING (group_id)
