SELECT message_id, PatientId, PatientName, City, PostCode, Disease FROM messages
