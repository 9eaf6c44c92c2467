-- In CSV, empty text reads as null.
SELECT nullif(circuitId, '') AS circuitId, nullif(url, '') AS url, nullif(circuitName, '') AS circuitName, lat, long,
       nullif(locality, '') AS locality, nullif(country, '') AS country, batch_id
FROM raw_circuits
WHERE batch_id = (SELECT max(batch_id) FROM raw_circuits)
