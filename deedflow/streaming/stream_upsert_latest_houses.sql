SELECT * FROM house_extracts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
