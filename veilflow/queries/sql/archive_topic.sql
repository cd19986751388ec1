SELECT message_id, msg_partition, msg_offset, sent_at, payload FROM message_texts
