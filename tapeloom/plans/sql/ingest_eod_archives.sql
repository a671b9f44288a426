-- SQL cannot open a zip, so this statement and those that use it need the unpacked lines as a table.
SELECT * FROM report_lines
