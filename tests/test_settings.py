import pytest

from driftline.settings import HOUR, MINUTE, DetectorSettings, Series, duration_micros
from tests.rows import INF, NAN


def test_durations_parse_to_microseconds():
    assert duration_micros("1 minute") == MINUTE
    assert duration_micros("5 hours") == 5 * HOUR
    assert duration_micros("0 seconds", allow_zero=True) == 0


@pytest.mark.parametrize(
    "setting",
    [
        {"length": "5"},
        {"length": "1 month"},
        {"slide": "0 minutes"},
        {"slide": "6 minutes"},
        {"delay": "-1 minute"},
        {"alpha": 0},
        {"alpha": 30},
        {"alpha": NAN},
        {"threshold": 0},
        {"k": INF},
        {"min_periods": 0},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        DetectorSettings(**setting)


def test_series_rejects_bare_string_as_keys():
    with pytest.raises(TypeError):
        Series(keys="symbol")
