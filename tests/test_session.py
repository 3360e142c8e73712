"""Recommended session settings scale with the input."""

from cinelake.session import recommended_conf


def test_shuffle_width_grows_with_input():
    small = recommended_conf(10 * 1024**3)
    big = recommended_conf(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
