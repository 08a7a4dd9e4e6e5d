"""Reports on visits, pages, sites and sensors on small tables with results worked out by hand."""

import datetime

from eventide.plans import clicks, levels, profiles, text
from tests.helpers import rows, write_tables

MINUTE = 60_000
DAY = datetime.datetime(2026, 3, 1)


def clicks_at(*moments):
    """Click rows from (user, minute, page)."""
    return [(i, name, url, round(minute * MINUTE), DAY) for i, (name, minute, url) in enumerate(moments)]


def test_levels_by_site_follow_moved_sensors(spark):
    placed = [(1, "a", "north", 0), (2, "b", "north", 0), (3, "b", "south", 100), (4, "b", None, 200), (5, "b", "south", 200), (6, "c", None, 0)]
    given = [("a", 1, 10), ("a", 2, 10), ("a", 3, 40), ("b", 99, 50), ("b", 100, 7), ("b", 250, 9), ("c", 5, 1), ("d", 5, 1), ("a", 9, -1)]
    data = write_tables(spark, {"sensor_placements": placed, "sensor_readings": [(i, *r) for i, r in enumerate(given)]})
    assert rows(levels.site_level_hourly(spark, data), "site", "hour_start", "sensors", "readings", "min_level", "max_level", "avg_level") == [
        ("north", 0, 2, 4, 10, 50, 35.0), ("south", 0, 1, 2, 7, 9, 8.0)]


def test_levels_at_common_steps(spark):
    data = write_tables(spark, {"sensor_readings": [(1, "s", 10, 5), (2, "s", 290, 7), (3, "s", 600, 9), (0, "s", 600, 4), (4, "t", -301, 1), (5, "t", -299, 2)]})
    found = rows(levels.sensor_level_grid(spark, data).where("id = 's'"), "step_ts", "vc", "age_s")
    assert found == [(300, 7, 10), *((600 + 300 * i, 9, 300 * i) for i in range(12))]
    assert rows(levels.sensor_level_grid(spark, data).where("id = 't'"), "step_ts", "vc")[:2] == [(-300, 1), (0, 2)]


def test_pauses_of_sensors(spark):
    given = [("s", t) for t in (0, 10, 10, 20, 50, 80)] + [("once", 100)]
    data = write_tables(spark, {"sensor_readings": [(i, s, t, None) for i, (s, t) in enumerate(given)]})
    found = levels.sensor_silence_report(spark, data)
    assert {tuple(r) for r in found.collect()} == {("s", 80, 20, 10, 30, 20), ("once", 100, 0, None, None, None)}


def test_profiles_and_daily_figures_can_be_built_again(spark, tmp_path):
    made = clicks_at(("u", 0, "/b"), ("u", 10, "/a"), ("u", 50, None), ("v", 1500, "/c"), ("u", 1441, "/a"))
    actions = [(1, "u", "order", 7), (2, "u", None, 9), (3, "w", "pay", 1500 * MINUTE), (4, "w", "pay", 1501 * MINUTE)]
    data = write_tables(spark, {"click_events": made, "cart_actions": actions})
    for _ in range(2):
        found = {tuple(r) for r in profiles.user_profile_build(spark, data, str(tmp_path / "users")).collect()}
        assert found == {
            ("u", 0, 1441 * MINUTE, 4, 3, "/a", 1, 0, None),
            ("v", 1500 * MINUTE, 1500 * MINUTE, 1, 1, "/c", 0, 0, None),
            ("w", 1500 * MINUTE, 1501 * MINUTE, 0, 0, None, 0, 2, "pay"),
        }
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    days = profiles.shop_daily_build(spark, data, str(tmp_path / "days"))
    assert {tuple(r) for r in days.collect()} == {(first, 3, 1, 1, 2, 1, 0, 0), (second, 2, 2, 1, 2, 0, 2, 1)}
    # A late click on the first day corrects that day and who is new on the second.
    late = write_tables(spark, {"click_events": [*made, (99, "v", "/", 5, DAY)], "cart_actions": actions})
    days = profiles.shop_daily_build(spark, late, str(tmp_path / "days"))
    assert {tuple(r) for r in days.collect()} == {(first, 4, 2, 2, 3, 1, 0, 0), (second, 2, 2, 0, 2, 0, 2, 1)}


def test_rankings_of_pages_users_and_words(spark):
    """Ties go to the name that comes first; copies count once."""
    at = datetime.datetime(2026, 3, 1, 5, 0, tzinfo=datetime.timezone.utc)
    seen = [("u", "/a", 0), ("v", "/a", 1), ("u", "/b", 2), ("u", "/b", 3), ("w", "/c", 4), ("w", "/a", 6), ("x", "/c", 6)]
    made = [(i, n, u, 1000 * s, at + datetime.timedelta(seconds=s)) for i, (n, u, s) in enumerate(seen)]
    words = [(i, "f", i, v) for i, v in enumerate(["b a b", "c c  a", "a b"])]
    data = write_tables(spark, {"click_events": [*made, made[2]], "text_lines": words})
    ranked = clicks.click_url_sliding_ranking(spark, data).selectExpr("second(window_start) as s", "rank", "url", "views")
    assert rows(ranked, "s", "rank", "url", "views") == [
        (0, 1, "/a", 3), (0, 2, "/b", 2), (0, 3, "/c", 2), (5, 1, "/a", 1), (5, 2, "/c", 1), (55, 1, "/a", 2), (55, 2, "/b", 2), (55, 3, "/c", 1)]
    top = clicks.window_top_urls(spark, data, k=1).selectExpr("second(window_start) as s", "rank", "url")
    assert rows(top, "s", "rank", "url") == [(0, 1, "/a"), (5, 1, "/a"), (55, 1, "/a")]
    assert rows(clicks.hourly_top_users(spark, data), "rank", "name", "visits") == [(1, "u", 3), (2, "w", 2), (3, "v", 1)]
    assert rows(clicks.url_heavy_hitters_approx(spark, data, share=0.4), "url", "views_approx") == [("/a", 3.0)]
    assert rows(clicks.click_cart_conversion_by_url(spark, write_tables(spark, {
        "click_events": made, "cart_actions": [(1, "u", "cart", 3000), (2, "u", "pay", 2500), (2, "u", "pay", 2500), (3, "w", "cart", 9000)]
    })), "url", "clicks", "converted") == [("/a", 3, 0), ("/b", 2, 2), ("/c", 2, 0)]
    assert rows(text.top_words(spark, data), "rank", "word", "count") == [(1, "a", 3), (2, "b", 3), (3, "c", 2)]
