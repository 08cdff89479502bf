WITH owners AS (
  SELECT n_number, trim(regexp_replace(upper(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name FROM registry
),
airlines AS (
  SELECT DISTINCT unique_carrier, trim(regexp_replace(upper(unique_carrier_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name
  FROM carriers
),
pairs AS (
  SELECT o.name AS owner, a.unique_carrier, levenshtein(o.name, a.name) AS distance, greatest(length(o.name), length(a.name)) AS longer
  FROM (SELECT DISTINCT name FROM owners WHERE name != '') o
  JOIN airlines a ON a.name != '' AND 10 * abs(length(o.name) - length(a.name)) <= greatest(length(o.name), length(a.name))
)
SELECT o.n_number, p.unique_carrier, CAST(min(p.distance) AS INT) AS distance,
       'N' || trim(o.n_number, ' ') IN (SELECT tailnum FROM flights WHERE tailnum IS NOT NULL) AS flown
FROM (SELECT *, row_number() OVER () AS copy FROM owners) o JOIN pairs p ON p.owner = o.name AND 10 * p.distance <= p.longer
GROUP BY o.copy, o.n_number, p.unique_carrier
