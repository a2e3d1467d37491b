WITH {{clean}}, {{weekly}}, {{filled}}, {{permutation}}
SELECT unique_id, permutation_entropy FROM perm
