SELECT o_orderkey, o_custkey, o_orderstatus, o_orderpriority, o_orderdate
FROM orders
WHERE o_orderdate < TIMESTAMP '2001-08-02' - INTERVAL 90 DAY
    AND (o_orderstatus = 'F' OR o_orderpriority = '5-LOW')
