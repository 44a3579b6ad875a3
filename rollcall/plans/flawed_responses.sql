-- uses: response_results
SELECT response_id, http_status, reason,
       CASE reason WHEN 'missing_field' THEN first_absent WHEN 'null_field' THEN first_null END
           AS field_path
FROM response_results
WHERE place = 0 AND reason IS NOT NULL
