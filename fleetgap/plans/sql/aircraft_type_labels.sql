SELECT n_number, type_aircraft,
  CASE type_aircraft
    WHEN '1' THEN 'Glider'
    WHEN '2' THEN 'Balloon'
    WHEN '3' THEN 'Blimp/Dirigible'
    WHEN '4' THEN 'Fixed wing single engine'
    WHEN '5' THEN 'Fixed wing multi engine'
    WHEN '6' THEN 'Rotorcraft'
    WHEN '7' THEN 'Weight-shift-control'
    WHEN '8' THEN 'Powered Parachute'
    WHEN '9' THEN 'Gyroplane'
  END AS type_label
FROM registry
