WITH located AS (
    SELECT * FROM current_circuits WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.circuit_id AS circuit_id_a, b.circuit_id AS circuit_id_b,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_km
FROM located a JOIN located b ON a.circuit_id < b.circuit_id
WHERE distance_km <= 2
