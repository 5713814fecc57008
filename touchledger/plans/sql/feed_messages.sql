-- Each received message once.
SELECT DISTINCT * FROM event_feed
