-- The rows of pairs with the great-circle metres from (lat, lon) to (latitude, longitude).
SELECT *,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
    ))) AS distance_m
FROM pairs
