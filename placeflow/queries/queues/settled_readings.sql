SELECT *, make_timestamp(epoch_us(calculation_timestamp)) + INTERVAL 9 HOUR AS local_time
FROM waiting_readings
QUALIFY row_number() OVER (PARTITION BY id, calculation_timestamp ORDER BY reading_id DESC) = 1
