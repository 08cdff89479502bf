SELECT code, mfr, CASE
      WHEN mfr ILIKE 'BOEING%' THEN 'BOEING'
      WHEN mfr ILIKE '%DOUGLAS%' THEN 'DOUGLAS'
      WHEN mfr ILIKE '%BOMBARDIER%' THEN 'BOMBARDIER'
      WHEN mfr ILIKE '%CESSNA%' THEN 'CESSNA'
      WHEN mfr ILIKE '%EMBRAER%' THEN 'EMBRAER'
      WHEN mfr ILIKE '%CANADAIR%' THEN 'CANADAIR'
      WHEN mfr ILIKE '%AIRBUS%' THEN 'AIRBUS'
      ELSE mfr
    END AS mfr_norm
FROM aircraft_catalog
