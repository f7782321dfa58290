SELECT * FROM weekly_sales WHERE regionid = 'A0000003' AND product IN ('P000001', 'P000002')
