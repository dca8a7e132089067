SELECT partition_id, msg_offset, $message_id FROM topic_messages
