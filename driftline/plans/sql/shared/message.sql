concat_ws(' | ',
        CASE WHEN latest_close > ewma THEN 'bullish: buy or hold' ELSE 'bearish: sell, short or avoid' END,
        CASE WHEN is_band_anomaly AND latest_close > upper_band THEN 'overbought' WHEN is_band_anomaly
            THEN 'undervalued' END,
        CASE WHEN abs(z_score) > 2 THEN printf('anomaly (z=%.2f)', z_score) END)
