WITH {{clean}}, {{weekly}}, {{filled}}, {{series}}, {{intermittency}}
SELECT unique_id, zero_pct, cv, cv2, adi, demand_class FROM inter_cls
