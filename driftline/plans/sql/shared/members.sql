-- Every row of points (symbol, ts, id, x) in each of its five-minute windows.
members AS (
    SELECT points.*,
        date_trunc('minute', ts) - to_minutes(back) AS window_start,
        date_trunc('minute', ts) + to_minutes(5 - back) AS window_end
    FROM points, range(5) AS offsets(back)
)
