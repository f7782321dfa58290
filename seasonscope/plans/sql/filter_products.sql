SELECT * FROM weekly_sales WHERE product IN ('P000001', 'P000002')
