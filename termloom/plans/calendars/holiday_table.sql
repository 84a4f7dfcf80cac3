-- One date per document and holiday name.
SELECT doc_id, description, line_no, holiday_date FROM general_holiday_dates WHERE is_used
