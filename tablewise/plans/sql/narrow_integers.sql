WITH r AS (
SELECT 'sk_id_curr' AS column_name, min(sk_id_curr)::BIGINT AS mn, max(sk_id_curr)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'target' AS column_name, min(target)::BIGINT AS mn, max(target)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'cnt_children' AS column_name, min(cnt_children)::BIGINT AS mn, max(cnt_children)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'days_birth' AS column_name, min(days_birth)::BIGINT AS mn, max(days_birth)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'days_employed' AS column_name, min(days_employed)::BIGINT AS mn, max(days_employed)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'flag_mobil' AS column_name, min(flag_mobil)::BIGINT AS mn, max(flag_mobil)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'flag_document_3' AS column_name, min(flag_document_3)::BIGINT AS mn, max(flag_document_3)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'region_rating_client' AS column_name, min(region_rating_client)::BIGINT AS mn, max(region_rating_client)::BIGINT AS mx FROM loan_applications
UNION ALL SELECT 'hour_appr_process_start' AS column_name, min(hour_appr_process_start)::BIGINT AS mn, max(hour_appr_process_start)::BIGINT AS mx FROM loan_applications)
SELECT column_name, mn AS min, mx AS max,
       CASE WHEN mn >= -128 AND mx <= 127 THEN 'TINYINT' WHEN mn >= -32768 AND mx <= 32767 THEN 'SMALLINT'
            WHEN mn >= -2147483648 AND mx <= 2147483647 THEN 'INT' ELSE 'BIGINT' END AS target_type,
       CASE WHEN mn >= 0 AND mx < 255 THEN 'uint8' WHEN mn >= 0 AND mx < 65535 THEN 'uint16'
            WHEN mn >= 0 AND mx < 4294967295 THEN 'uint32'
            WHEN mn > -128 AND mx < 127 THEN 'int8' WHEN mn > -32768 AND mx < 32767 THEN 'int16'
            WHEN mn > -2147483648 AND mx < 2147483647 THEN 'int32' ELSE 'int64' END AS reference_type
FROM r WHERE mn IS NOT NULL
