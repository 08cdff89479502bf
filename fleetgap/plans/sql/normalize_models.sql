SELECT code, model, CASE
      WHEN model IS NULL THEN NULL
      WHEN strpos(model, 'EMB') > 0
        THEN CASE WHEN regexp_matches(model, '^EMB-[0-9]{3}') THEN substr(model, 1, 7) ELSE model END
      WHEN regexp_matches(model, '7[0-9]7')
        THEN CASE WHEN regexp_matches(model, '^7[0-9]7') THEN substr(model, 1, 3) ELSE model END
      WHEN strpos(model, 'DC-9') > 0
        THEN CASE WHEN starts_with(model, 'DC-9') THEN 'DC-9' ELSE model END
      WHEN model = 'DC9-15' THEN 'DC-9'
      WHEN strpos(model, 'DHC-8') > 0
        THEN CASE WHEN starts_with(model, 'DHC-8') THEN 'DHC-8' ELSE model END
      WHEN strpos(model, 'CL-60') > 0
        THEN CASE WHEN regexp_matches(model, '^CL-[0-9]{3}') THEN substr(model, 1, 6) ELSE model END
      ELSE model
    END AS family
FROM aircraft_catalog
