SELECT count(*) FILTER (WHERE occupation_type IS NULL AND (ext_source_1 IS NULL OR isnan(ext_source_1))
                          AND (amt_goods_price IS NULL OR isnan(amt_goods_price))) AS fully_null_rows
FROM loan_applications
