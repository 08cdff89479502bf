SELECT trim(mode_s_code_hex, ' ') AS address, count(*) AS registrations
FROM registry
WHERE mode_s_code_hex IS NOT NULL
GROUP BY trim(mode_s_code_hex, ' ')
HAVING count(*) > 1
