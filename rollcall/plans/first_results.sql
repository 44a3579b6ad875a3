-- uses: response_results
SELECT response_id, http_status, document IS NOT NULL AS is_object,
       CASE WHEN json_type(profile) = 'VARCHAR' THEN 'string'
            WHEN json_type(profile) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(profile)) END AS result_type
FROM response_results
WHERE place = 0
