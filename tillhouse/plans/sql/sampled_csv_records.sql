-- The default sample of each accepted CSV file.
WITH offered AS (
    SELECT *, file_name AS load_name, line_no AS row_seq
    FROM {{typed_csv_records}}
    WHERE file_name IN (SELECT file_name FROM {{validate_csv_files}} WHERE status = 'ok')
)
SELECT * FROM {{default_sample}}
