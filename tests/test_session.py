"""Recommended session settings never override what is already set."""

from tillroll.session import configure


def test_configure_keeps_existing_settings(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    changed = configure(spark)
    assert "spark.sql.session.timeZone" not in changed
    assert spark.conf.get("spark.sql.session.timeZone") == before
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
