from vigil.operators.audience import release_health


def test_releases_are_compared_with_the_one_before(spark):
    # Made-up sessions: (platform, version, session, event).
    rows = [("ios", "3.9.2", "a", "tap"), ("ios", "3.9.2", "b", "crash"), ("ios", "3.9.2", "b", "crash"),
            ("ios", "3.10.0", "c", "tap"), ("ios", "3.10.0", "d", None), ("ios", "3.10.0", "e", "anr"),
            ("ios", "3.10.0-beta", "f", "tap"), ("ios", "03.9.9", "f", "tap"), ("android", "3.9.3", "g", "tap"),
            ("web", "3.9.4", "h", "crash"), ("ios", None, "i", "tap"), ("ios", "3.9.5", None, "tap")]
    ev = spark.createDataFrame(rows, "platform string, app_version string, session_id string, event_name string")
    assert sorted(map(tuple, release_health(ev).collect())) == [
        ("android", "3.9.3", 1, 0, 100.0, None, None),
        ("ios", "03.9.9", 1, 0, 100.0, None, None),
        ("ios", "3.10.0", 3, 1, 66.67, "3.9.2", 16.67),
        ("ios", "3.10.0-beta", 1, 0, 100.0, None, None),
        ("ios", "3.9.2", 2, 1, 50.0, None, None)]
    assert release_health(ev.limit(0)).count() == 0
