from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from quayside.errors import LoadError
from quayside.scratch import (
    materialize,
    allocate_scratch_folder,
    scratch_scope,
    shared_root,
)
from quayside.session import session_settings


def make_fake_session(master, checkpoint_dir):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_under_shared_root(spark):
    materialized_df = materialize(spark.range(10))
    root = shared_root(spark).removeprefix("file:")
    assert spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:") in root
    assert all(root in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 10


def test_scratch_scope_removes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(unscoped_df).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        shared_root(make_fake_session("yarn", "s3a://shared/work/"))
        == "s3a://shared/work"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session(master, None))


def test_rejects_scratch_folder_not_shared_with_executors(spark, tmp_path, monkeypatch):
    cluster_session = make_fake_session("yarn", f"file:{tmp_path}/unshared")
    cluster_session.sparkContext.defaultParallelism = 2
    with pytest.raises(LoadError, match="not mounted on every machine"):
        allocate_scratch_folder(cluster_session)
    monkeypatch.setattr("quayside.scratch._is_local", lambda _: False)
    monkeypatch.setattr(
        "quayside.scratch.shared_root", lambda _: f"file:{tmp_path}/shared"
    )
    assert allocate_scratch_folder(spark).startswith(f"file:{tmp_path}/shared/")


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_values = [spark.conf.get(name) for name in settings]
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name) for name in settings] == original_values
