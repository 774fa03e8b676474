SELECT id, waiting,
    TRY_CAST(rec_quality AS DECIMAL(15, 14)) AS rec_quality,
    TRY_CAST(rec_balanced AS DECIMAL(15, 14)) AS rec_balanced,
    TRY_CAST(rec_convenience AS DECIMAL(15, 14)) AS rec_convenience,
    calculation_timestamp
FROM waiting_readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY calculation_timestamp DESC, reading_id DESC) = 1
