-- Every valid order with the province of its address.
-- uses: orders_located
SELECT seq, ip_num, kind, fee, province FROM orders_located
