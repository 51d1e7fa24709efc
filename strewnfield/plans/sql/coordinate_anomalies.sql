SELECT line_id, id, reclat, reclong,
       CASE WHEN reclat NOT BETWEEN -90 AND 90 OR reclong NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            ELSE 'zero_placeholder' END AS anomaly
FROM landings
WHERE reclat IS NOT NULL AND reclong IS NOT NULL
  AND (reclat NOT BETWEEN -90 AND 90 OR reclong NOT BETWEEN -180 AND 180 OR (reclat = 0 AND reclong = 0))
