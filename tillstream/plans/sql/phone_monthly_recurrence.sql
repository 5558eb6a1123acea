-- The order-dependent figure per phone and month that older consumers rely on.
-- uses: payments_valid
SELECT month, phone,
    list_reduce(
        list({'money': money::DOUBLE, 'n': 1} ORDER BY seq),
        lambda m, x: {'money': (m.money + x.money) / (m.n + 1), 'n': m.n + 1}
    ).money AS money,
    count(*) AS cnt
FROM payments_valid
GROUP BY month, phone
