SELECT DISTINCT icao FROM sightings WHERE bad = false
