"""Session helpers and the command-line runner."""

import os

import pytest

from tradeflow.__main__ import _reports, _resolve
from tradeflow.session import is_one_machine, make_private_dir, scale_settings, work_root


def test_scale_settings_cap_and_floor():
    big = scale_settings(100 * 1024 ** 4)
    small = scale_settings(1024 ** 3)
    assert big["spark.sql.shuffle.partitions"] == "32768"
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)


def test_work_root_follows_the_checkpoint_setting(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_only_local_masters_may_take_a_local_folder():
    assert all(map(is_one_machine, ["local", "local[*]", "local[8]"]))
    assert not any(map(is_one_machine, ["yarn", "spark://host:7077", "k8s://host", "local-cluster[3,2,1024]"]))


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_private_folder_is_new_and_owner_only(spark, tmp_path, scheme):
    folder = tmp_path / "kept" / "passwords"
    make_private_dir(spark, f"{scheme}{folder}")
    assert os.stat(folder).st_mode & 0o777 == 0o700
    with pytest.raises(FileExistsError):
        make_private_dir(spark, f"{scheme}{folder}")


def test_streaming_state_spills_to_disk(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_cli_lists_and_resolves_reports():
    names = _reports()
    assert "sales.invoice_running_total" in names and "streaming.jobs.catalog_feed_stream_upsert" in names
    assert _resolve("sales.invoice_running_total").__name__ == "invoice_running_total"


def test_cli_runs_a_report_to_parquet(spark, data_dir, tmp_path):
    from tradeflow.__main__ import main

    out = str(tmp_path / "items")
    before = {key: spark.conf.get(key, None) for key in scale_settings(0)}
    try:
        main(["catalog.items_by_name", data_dir, "--output", out, "--param", "contains=urgent"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    written = spark.read.parquet(out)
    assert written.columns == ["stock_item_id", "stock_item_name"]
    assert written.count() > 0
