SELECT * FROM lead_docs
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC, doc_id DESC) = 1
