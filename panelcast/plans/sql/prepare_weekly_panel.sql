WITH {{clean}}, {{weekly}}, {{filled}}, {{calendar_weekly}}, {{prepared}}
SELECT * FROM prepared
