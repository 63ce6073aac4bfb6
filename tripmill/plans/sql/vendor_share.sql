SELECT vendor_id,
       count(vendor_id) AS trip_count,
       trip_count * 100 / nullif((SELECT count(vendor_id) FROM enriched_trips), 0) AS share_pct
FROM enriched_trips
GROUP BY vendor_id
