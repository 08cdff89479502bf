SELECT code, mfr, model, CASE mfr
      WHEN 'BOEING' THEN substr(model, 1, 3)
      WHEN 'DOUGLAS' THEN substr(model, 1, 4)
      WHEN 'BOMBARDIER' THEN substr(model, 1, 4)
      WHEN 'CESSNA' THEN substr(model, 1, 3)
      WHEN 'EMBRAER' THEN substr(model, 1, 7)
      WHEN 'AIRBUS' THEN substr(model, 1, 4)
    END AS model_group
FROM (SELECT code, CASE
      WHEN mfr ILIKE 'BOEING%' THEN 'BOEING'
      WHEN mfr ILIKE '%DOUGLAS%' THEN 'DOUGLAS'
      WHEN mfr ILIKE '%BOMBARDIER%' THEN 'BOMBARDIER'
      WHEN mfr ILIKE '%CESSNA%' THEN 'CESSNA'
      WHEN mfr ILIKE '%EMBRAER%' THEN 'EMBRAER'
      WHEN mfr ILIKE '%CANADAIR%' THEN 'CANADAIR'
      WHEN mfr ILIKE '%AIRBUS%' THEN 'AIRBUS'
      ELSE mfr
    END AS mfr, model FROM aircraft_catalog)
