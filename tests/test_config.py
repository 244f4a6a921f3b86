"""Session sizing grows with the input and keeps partitions near the target size."""

from __future__ import annotations

from ledgerline.config import MIB, session_conf


def test_partitions_follow_input_size():
    small = session_conf(10 * MIB, cores=8)
    huge = session_conf(100 * (1 << 40), cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (128 * MIB)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
