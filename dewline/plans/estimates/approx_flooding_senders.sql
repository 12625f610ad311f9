-- The senders of at least 2% of the messages that name one.
SELECT
    device_mac_addr AS sender,
    count(*) AS message_count,
    (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM {{parse_topics}}
WHERE device_mac_addr IS NOT NULL
GROUP BY sender
QUALIFY 50 * message_count >= total_messages
