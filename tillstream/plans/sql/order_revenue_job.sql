-- The keyed store of shop revenue in total, per category and per province.
-- uses: sales_by_category, sales_by_province
SELECT 'exam:fee' AS store_key, 'allFee' AS field, sum(amount)::DECIMAL(28, 4) AS value
FROM sales_by_category
HAVING count(*) > 0
UNION ALL
SELECT 'exam:kindFee', kind, amount FROM sales_by_category
UNION ALL
SELECT 'exam:prov', province, amount FROM sales_by_province
