WITH {{clean}}, {{weekly}}, {{filled}}, {{series}}, {{lumpiness}}
SELECT unique_id, lumpiness, stability FROM lump
