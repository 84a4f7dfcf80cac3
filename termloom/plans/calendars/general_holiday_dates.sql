-- Every day that a document's holiday lines mention.
SELECT text_id AS doc_id, * EXCLUDE (kind, text_id) FROM text_holidays WHERE kind = 'document'
