SELECT n_number, mfr_mdl_code, trim(mode_s_code_hex, ' ') AS mode_s_code_hex, type_aircraft FROM registry
