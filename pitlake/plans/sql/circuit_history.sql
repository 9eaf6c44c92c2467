WITH states AS (
    SELECT circuitId AS circuit_id, batch_id,
           {circuit_name: title_case(circuitName), latitude: lat, longitude: long,
            locality: title_case(locality), country: country} AS state
    FROM circuit_versions
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY circuit_id ORDER BY batch_id)
)
SELECT circuit_id, row_number() OVER batches::INTEGER AS version, state.*, batch_id AS valid_from_batch,
       lead(batch_id) OVER batches AS valid_to_batch, lead(batch_id) OVER batches IS NULL AS is_current
FROM starts
WINDOW batches AS (PARTITION BY circuit_id ORDER BY batch_id)
