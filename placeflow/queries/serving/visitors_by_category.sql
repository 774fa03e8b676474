SELECT id,
    levels[1] AS time0, levels[2] AS time1, levels[3] AS time2, levels[4] AS time3, levels[5] AS time4,
    levels[6] AS time5, levels[7] AS time6, levels[8] AS time7, levels[9] AS time8, levels[10] AS time9,
    levels[11] AS time10, levels[12] AS time11, levels[13] AS time12, levels[14] AS time13, levels[15] AS time14,
    levels[16] AS time15, levels[17] AS time16, levels[18] AS time17, levels[19] AS time18, levels[20] AS time19,
    levels[21] AS time20, levels[22] AS time21, levels[23] AS time22, levels[24] AS time23,
    split(category_name, ' > ')[-1] AS category
FROM {measured_crawls}
WHERE is_current AND id IN (SELECT id FROM waiting_readings)
