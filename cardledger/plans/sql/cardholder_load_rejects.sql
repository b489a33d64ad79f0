-- Users-export lines refused by the cardholder load, with the first rule broken.
SELECT source_file, line_no, reason FROM cardholder_lines WHERE reason IS NOT NULL
