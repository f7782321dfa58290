SELECT regionid, productgroup, yearweek, CAST(volume * 1.2 AS DOUBLE) AS qty_new FROM group_volume
