import pytest

from routerank.params import check_delay, check_top_n, check_window, duration_seconds, seconds_text


def test_top_n_accepts_whole_numbers_and_digit_strings():
    assert check_top_n(0) == 0
    assert check_top_n(10) == 10
    assert check_top_n("3") == 3


@pytest.mark.parametrize("bad", [-1, 1.5, "x", "-2", "", None, True, "2.0"])
def test_top_n_rejects_everything_else(bad):
    with pytest.raises(ValueError):
        check_top_n(bad)


def test_durations():
    assert duration_seconds("10 seconds") == 10
    assert duration_seconds("1 day") == 86400
    assert duration_seconds("120 minutes") == 7200
    assert duration_seconds("12 hours") == 43200
    assert duration_seconds("1 hour 30 minutes") == 5400
    assert duration_seconds("interval 2 days") == 172800
    assert duration_seconds("500 milliseconds") == 0.5
    with pytest.raises(ValueError):
        duration_seconds("soon")


def test_window_slide_must_fit_the_size():
    check_window("10 seconds", "5 seconds")
    check_window("10 seconds", "10 seconds")
    with pytest.raises(ValueError):
        check_window("10 seconds", "20 seconds")
    with pytest.raises(ValueError):
        check_window("0 seconds")
    check_delay("0 seconds")


def test_seconds_text():
    assert seconds_text(15) == "15 seconds"
    with pytest.raises(ValueError):
        seconds_text(-1)
