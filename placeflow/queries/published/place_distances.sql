-- Every pair of located places with its haversine distance: the brute force that the grid searches must equal.
WITH located AS {located_places}
SELECT one, other,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(other.y - one.y) / 2) ** 2
        + cos(radians(one.y)) * cos(radians(other.y)) * sin(radians(other.x - one.x) / 2) ** 2
    ))) AS metres
FROM located one JOIN located other ON other.y BETWEEN one.y - 0.005 AND one.y + 0.005
