SELECT message_id, payload FROM message_texts
