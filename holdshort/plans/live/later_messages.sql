-- The readable messages from the first one that is an hour into the feed.
-- uses: parse_state_messages
SELECT * FROM parse_state_messages
WHERE seq >= (SELECT min(seq) FROM state_vectors WHERE ts >= (SELECT min(ts) + INTERVAL 1 HOUR FROM state_vectors))
