-- The stored inbound table with the messages' latest reports upserted.
-- uses: message_inbound
SELECT * EXCLUDE (is_new)
FROM (SELECT *, true AS is_new FROM message_inbound UNION ALL SELECT *, false FROM stored_inbound)
QUALIFY row_number() OVER (PARTITION BY icao24, airport_icao ORDER BY last_seen DESC, is_new DESC) = 1
