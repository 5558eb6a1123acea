-- The valid shop orders as a typed table, with numeric addresses.
-- uses: orders_valid
SELECT seq, buyer, ip, ip_num, kind, product, fee FROM orders_valid
