SELECT r.n_number, r.mfr_mdl_code, trim(r.mode_s_code_hex, ' ') AS mode_s_code_hex, r.type_aircraft,
       trim(r.mode_s_code_hex, ' ') AS icao
FROM registry r
WHERE EXISTS (
  SELECT 1 FROM sightings s WHERE s.bad = false AND s.icao = trim(r.mode_s_code_hex, ' ')
)
