SELECT * FROM sightings WHERE bad = false
