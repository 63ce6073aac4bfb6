SELECT t.*,
       p.borough AS pu_borough,
       p.zone AS pu_zone,
       d.borough AS do_borough,
       d.zone AS do_zone
FROM clean_trips t
LEFT JOIN zones p ON p.location_id = t.pu_location_id
LEFT JOIN zones d ON d.location_id = t.do_location_id
