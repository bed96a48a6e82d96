SELECT geolocation_zip_code_prefix AS zip_prefix, favg(geolocation_lat) AS lat,
       favg(geolocation_lng) AS lng, max(geolocation_state) AS uf
FROM raw_geolocation
GROUP BY ALL
