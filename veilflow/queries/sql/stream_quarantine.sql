SELECT message_id, msg_partition, msg_offset, reason, octet_length(value)::INT AS n_bytes
FROM messages WHERE NOT is_accepted
