window_start, window_end, latest_close, ewma, z_score, is_z_anomaly, upper_band, lower_band, is_band_anomaly
