SELECT DISTINCT user_id, registration,
       epoch_ms(CASE WHEN registration BETWEEN -62135596800000 AND 253402300799999
                     THEN registration END) AS registered_at
FROM staging_events
