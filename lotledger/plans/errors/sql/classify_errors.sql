-- uses: classified_log
SELECT row_id, error_type, section, data_quality_type FROM classified_log
