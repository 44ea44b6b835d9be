WITH {{bar_windows}}
SELECT symbol, window_start, window_end, value_count,
    list_max(list_transform(closes, lambda x, place: list_max(closes[:place]) - x)) AS largest_fall
FROM windows
