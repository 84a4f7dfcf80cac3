-- The clean lines of pages 2 and 3 of each document.
SELECT text_id AS doc_id, line_no, line_text, month_name, doc_year FROM text_lines WHERE kind = 'document'
