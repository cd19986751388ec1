SELECT version_id, doc_id, wrap_depth, element_no, PatientId, PatientName, City, PostCode, Disease
FROM versions JOIN parsed ON origin = 'store' AND origin_id = version_id
