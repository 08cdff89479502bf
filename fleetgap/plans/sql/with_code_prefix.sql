SELECT *, substr(mfr_mdl_code, 1, 5) AS short_code FROM registry
