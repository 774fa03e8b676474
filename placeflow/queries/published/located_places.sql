SELECT * FROM app_places WHERE abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0)
