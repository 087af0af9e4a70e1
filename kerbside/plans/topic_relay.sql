-- Every message of the live topic, key and payload unchanged.
SELECT msg_key, msg_value FROM feed_messages WHERE topic = 'pvr.live'
