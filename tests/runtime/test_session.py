from hashmark.runtime import configure


def test_extra_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set("hashmark.test.chosen", "by the owner")
    configure(
        session,
        {"hashmark.test.chosen": "by default", "hashmark.test.unset": "by default"},
    )
    assert [
        session.conf.get(f"hashmark.test.{name}") for name in ("chosen", "unset")
    ] == ["by the owner", "by default"]
