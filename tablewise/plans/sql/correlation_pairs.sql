SELECT col_a, col_b, r, n FROM (
SELECT 'sk_id_curr' AS col_a, 'target' AS col_b, 0 AS i, 1 AS j, corr(target, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND target IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'cnt_children' AS col_b, 0 AS i, 2 AS j, corr(cnt_children, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND cnt_children IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'cnt_fam_members' AS col_b, 0 AS i, 3 AS j, corr(cnt_fam_members, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND cnt_fam_members IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'amt_income_total' AS col_b, 0 AS i, 4 AS j, corr(amt_income_total, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND amt_income_total IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'amt_credit' AS col_b, 0 AS i, 5 AS j, corr(amt_credit, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND amt_credit IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'amt_annuity' AS col_b, 0 AS i, 6 AS j, corr(amt_annuity, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND amt_annuity IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'amt_goods_price' AS col_b, 0 AS i, 7 AS j, corr(amt_goods_price, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'days_birth' AS col_b, 0 AS i, 8 AS j, corr(days_birth, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'days_employed' AS col_b, 0 AS i, 9 AS j, corr(days_employed, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'flag_mobil' AS col_b, 0 AS i, 10 AS j, corr(flag_mobil, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'flag_document_3' AS col_b, 0 AS i, 11 AS j, corr(flag_document_3, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'region_rating_client' AS col_b, 0 AS i, 12 AS j, corr(region_rating_client, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'hour_appr_process_start' AS col_b, 0 AS i, 13 AS j, corr(hour_appr_process_start, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'sk_id_curr' AS col_a, 'ext_source_1' AS col_b, 0 AS i, 14 AS j, corr(ext_source_1, sk_id_curr) AS r, count(*) FILTER (WHERE sk_id_curr IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'cnt_children' AS col_b, 1 AS i, 2 AS j, corr(cnt_children, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND cnt_children IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'cnt_fam_members' AS col_b, 1 AS i, 3 AS j, corr(cnt_fam_members, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND cnt_fam_members IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'amt_income_total' AS col_b, 1 AS i, 4 AS j, corr(amt_income_total, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND amt_income_total IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'amt_credit' AS col_b, 1 AS i, 5 AS j, corr(amt_credit, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND amt_credit IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'amt_annuity' AS col_b, 1 AS i, 6 AS j, corr(amt_annuity, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND amt_annuity IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'amt_goods_price' AS col_b, 1 AS i, 7 AS j, corr(amt_goods_price, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'days_birth' AS col_b, 1 AS i, 8 AS j, corr(days_birth, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'days_employed' AS col_b, 1 AS i, 9 AS j, corr(days_employed, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'flag_mobil' AS col_b, 1 AS i, 10 AS j, corr(flag_mobil, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'flag_document_3' AS col_b, 1 AS i, 11 AS j, corr(flag_document_3, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'region_rating_client' AS col_b, 1 AS i, 12 AS j, corr(region_rating_client, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'hour_appr_process_start' AS col_b, 1 AS i, 13 AS j, corr(hour_appr_process_start, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'target' AS col_a, 'ext_source_1' AS col_b, 1 AS i, 14 AS j, corr(ext_source_1, target) AS r, count(*) FILTER (WHERE target IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'cnt_fam_members' AS col_b, 2 AS i, 3 AS j, corr(cnt_fam_members, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND cnt_fam_members IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'amt_income_total' AS col_b, 2 AS i, 4 AS j, corr(amt_income_total, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND amt_income_total IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'amt_credit' AS col_b, 2 AS i, 5 AS j, corr(amt_credit, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND amt_credit IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'amt_annuity' AS col_b, 2 AS i, 6 AS j, corr(amt_annuity, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND amt_annuity IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'amt_goods_price' AS col_b, 2 AS i, 7 AS j, corr(amt_goods_price, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'days_birth' AS col_b, 2 AS i, 8 AS j, corr(days_birth, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'days_employed' AS col_b, 2 AS i, 9 AS j, corr(days_employed, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'flag_mobil' AS col_b, 2 AS i, 10 AS j, corr(flag_mobil, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'flag_document_3' AS col_b, 2 AS i, 11 AS j, corr(flag_document_3, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'region_rating_client' AS col_b, 2 AS i, 12 AS j, corr(region_rating_client, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'hour_appr_process_start' AS col_b, 2 AS i, 13 AS j, corr(hour_appr_process_start, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_children' AS col_a, 'ext_source_1' AS col_b, 2 AS i, 14 AS j, corr(ext_source_1, cnt_children) AS r, count(*) FILTER (WHERE cnt_children IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'amt_income_total' AS col_b, 3 AS i, 4 AS j, corr(amt_income_total, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND amt_income_total IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'amt_credit' AS col_b, 3 AS i, 5 AS j, corr(amt_credit, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND amt_credit IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'amt_annuity' AS col_b, 3 AS i, 6 AS j, corr(amt_annuity, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND amt_annuity IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'amt_goods_price' AS col_b, 3 AS i, 7 AS j, corr(amt_goods_price, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'days_birth' AS col_b, 3 AS i, 8 AS j, corr(days_birth, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'days_employed' AS col_b, 3 AS i, 9 AS j, corr(days_employed, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'flag_mobil' AS col_b, 3 AS i, 10 AS j, corr(flag_mobil, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'flag_document_3' AS col_b, 3 AS i, 11 AS j, corr(flag_document_3, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'region_rating_client' AS col_b, 3 AS i, 12 AS j, corr(region_rating_client, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'hour_appr_process_start' AS col_b, 3 AS i, 13 AS j, corr(hour_appr_process_start, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'cnt_fam_members' AS col_a, 'ext_source_1' AS col_b, 3 AS i, 14 AS j, corr(ext_source_1, cnt_fam_members) AS r, count(*) FILTER (WHERE cnt_fam_members IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'amt_credit' AS col_b, 4 AS i, 5 AS j, corr(amt_credit, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND amt_credit IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'amt_annuity' AS col_b, 4 AS i, 6 AS j, corr(amt_annuity, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND amt_annuity IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'amt_goods_price' AS col_b, 4 AS i, 7 AS j, corr(amt_goods_price, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'days_birth' AS col_b, 4 AS i, 8 AS j, corr(days_birth, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'days_employed' AS col_b, 4 AS i, 9 AS j, corr(days_employed, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'flag_mobil' AS col_b, 4 AS i, 10 AS j, corr(flag_mobil, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'flag_document_3' AS col_b, 4 AS i, 11 AS j, corr(flag_document_3, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'region_rating_client' AS col_b, 4 AS i, 12 AS j, corr(region_rating_client, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'hour_appr_process_start' AS col_b, 4 AS i, 13 AS j, corr(hour_appr_process_start, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS col_a, 'ext_source_1' AS col_b, 4 AS i, 14 AS j, corr(ext_source_1, amt_income_total) AS r, count(*) FILTER (WHERE amt_income_total IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'amt_annuity' AS col_b, 5 AS i, 6 AS j, corr(amt_annuity, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND amt_annuity IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'amt_goods_price' AS col_b, 5 AS i, 7 AS j, corr(amt_goods_price, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'days_birth' AS col_b, 5 AS i, 8 AS j, corr(days_birth, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'days_employed' AS col_b, 5 AS i, 9 AS j, corr(days_employed, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'flag_mobil' AS col_b, 5 AS i, 10 AS j, corr(flag_mobil, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'flag_document_3' AS col_b, 5 AS i, 11 AS j, corr(flag_document_3, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'region_rating_client' AS col_b, 5 AS i, 12 AS j, corr(region_rating_client, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'hour_appr_process_start' AS col_b, 5 AS i, 13 AS j, corr(hour_appr_process_start, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_credit' AS col_a, 'ext_source_1' AS col_b, 5 AS i, 14 AS j, corr(ext_source_1, amt_credit) AS r, count(*) FILTER (WHERE amt_credit IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'amt_goods_price' AS col_b, 6 AS i, 7 AS j, corr(amt_goods_price, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND amt_goods_price IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'days_birth' AS col_b, 6 AS i, 8 AS j, corr(days_birth, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'days_employed' AS col_b, 6 AS i, 9 AS j, corr(days_employed, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'flag_mobil' AS col_b, 6 AS i, 10 AS j, corr(flag_mobil, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'flag_document_3' AS col_b, 6 AS i, 11 AS j, corr(flag_document_3, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'region_rating_client' AS col_b, 6 AS i, 12 AS j, corr(region_rating_client, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'hour_appr_process_start' AS col_b, 6 AS i, 13 AS j, corr(hour_appr_process_start, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS col_a, 'ext_source_1' AS col_b, 6 AS i, 14 AS j, corr(ext_source_1, amt_annuity) AS r, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'days_birth' AS col_b, 7 AS i, 8 AS j, corr(days_birth, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND days_birth IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'days_employed' AS col_b, 7 AS i, 9 AS j, corr(days_employed, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'flag_mobil' AS col_b, 7 AS i, 10 AS j, corr(flag_mobil, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'flag_document_3' AS col_b, 7 AS i, 11 AS j, corr(flag_document_3, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'region_rating_client' AS col_b, 7 AS i, 12 AS j, corr(region_rating_client, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'hour_appr_process_start' AS col_b, 7 AS i, 13 AS j, corr(hour_appr_process_start, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS col_a, 'ext_source_1' AS col_b, 7 AS i, 14 AS j, corr(ext_source_1, amt_goods_price) AS r, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_birth' AS col_a, 'days_employed' AS col_b, 8 AS i, 9 AS j, corr(days_employed, days_birth) AS r, count(*) FILTER (WHERE days_birth IS NOT NULL AND days_employed IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_birth' AS col_a, 'flag_mobil' AS col_b, 8 AS i, 10 AS j, corr(flag_mobil, days_birth) AS r, count(*) FILTER (WHERE days_birth IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_birth' AS col_a, 'flag_document_3' AS col_b, 8 AS i, 11 AS j, corr(flag_document_3, days_birth) AS r, count(*) FILTER (WHERE days_birth IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_birth' AS col_a, 'region_rating_client' AS col_b, 8 AS i, 12 AS j, corr(region_rating_client, days_birth) AS r, count(*) FILTER (WHERE days_birth IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_birth' AS col_a, 'hour_appr_process_start' AS col_b, 8 AS i, 13 AS j, corr(hour_appr_process_start, days_birth) AS r, count(*) FILTER (WHERE days_birth IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_birth' AS col_a, 'ext_source_1' AS col_b, 8 AS i, 14 AS j, corr(ext_source_1, days_birth) AS r, count(*) FILTER (WHERE days_birth IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_employed' AS col_a, 'flag_mobil' AS col_b, 9 AS i, 10 AS j, corr(flag_mobil, days_employed) AS r, count(*) FILTER (WHERE days_employed IS NOT NULL AND flag_mobil IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_employed' AS col_a, 'flag_document_3' AS col_b, 9 AS i, 11 AS j, corr(flag_document_3, days_employed) AS r, count(*) FILTER (WHERE days_employed IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_employed' AS col_a, 'region_rating_client' AS col_b, 9 AS i, 12 AS j, corr(region_rating_client, days_employed) AS r, count(*) FILTER (WHERE days_employed IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_employed' AS col_a, 'hour_appr_process_start' AS col_b, 9 AS i, 13 AS j, corr(hour_appr_process_start, days_employed) AS r, count(*) FILTER (WHERE days_employed IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'days_employed' AS col_a, 'ext_source_1' AS col_b, 9 AS i, 14 AS j, corr(ext_source_1, days_employed) AS r, count(*) FILTER (WHERE days_employed IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_mobil' AS col_a, 'flag_document_3' AS col_b, 10 AS i, 11 AS j, corr(flag_document_3, flag_mobil) AS r, count(*) FILTER (WHERE flag_mobil IS NOT NULL AND flag_document_3 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_mobil' AS col_a, 'region_rating_client' AS col_b, 10 AS i, 12 AS j, corr(region_rating_client, flag_mobil) AS r, count(*) FILTER (WHERE flag_mobil IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_mobil' AS col_a, 'hour_appr_process_start' AS col_b, 10 AS i, 13 AS j, corr(hour_appr_process_start, flag_mobil) AS r, count(*) FILTER (WHERE flag_mobil IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_mobil' AS col_a, 'ext_source_1' AS col_b, 10 AS i, 14 AS j, corr(ext_source_1, flag_mobil) AS r, count(*) FILTER (WHERE flag_mobil IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_document_3' AS col_a, 'region_rating_client' AS col_b, 11 AS i, 12 AS j, corr(region_rating_client, flag_document_3) AS r, count(*) FILTER (WHERE flag_document_3 IS NOT NULL AND region_rating_client IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_document_3' AS col_a, 'hour_appr_process_start' AS col_b, 11 AS i, 13 AS j, corr(hour_appr_process_start, flag_document_3) AS r, count(*) FILTER (WHERE flag_document_3 IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'flag_document_3' AS col_a, 'ext_source_1' AS col_b, 11 AS i, 14 AS j, corr(ext_source_1, flag_document_3) AS r, count(*) FILTER (WHERE flag_document_3 IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'region_rating_client' AS col_a, 'hour_appr_process_start' AS col_b, 12 AS i, 13 AS j, corr(hour_appr_process_start, region_rating_client) AS r, count(*) FILTER (WHERE region_rating_client IS NOT NULL AND hour_appr_process_start IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'region_rating_client' AS col_a, 'ext_source_1' AS col_b, 12 AS i, 14 AS j, corr(ext_source_1, region_rating_client) AS r, count(*) FILTER (WHERE region_rating_client IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
UNION ALL SELECT 'hour_appr_process_start' AS col_a, 'ext_source_1' AS col_b, 13 AS i, 14 AS j, corr(ext_source_1, hour_appr_process_start) AS r, count(*) FILTER (WHERE hour_appr_process_start IS NOT NULL AND ext_source_1 IS NOT NULL) AS n FROM loan_applications
) WHERE n >= 2 AND r IS NOT NULL AND NOT isnan(r)
