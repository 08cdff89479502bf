SELECT * REPLACE (trim(mode_s_code_hex, ' ') AS mode_s_code_hex) FROM registry
