-- The days on which each document suspends classes.
SELECT text_id AS doc_id, description, line_no, suspended_date FROM text_suspensions WHERE kind = 'document'
