SELECT line_id, file_id, name, id, nametype, recclass, mass_g, fall, year, reclat, reclong,
       geolocation, n_fields
FROM landings
