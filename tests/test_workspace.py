from pathlib import Path
from unittest.mock import Mock

import pytest

from tripmill.workspace import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    get_checkpoint_dir,
)


def make_session_without_workspace(master):
    session = Mock()
    session.conf.get.return_value = None
    checkpoint_dirs = [None]
    session.sparkContext = Mock(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_session_without_workspace("yarn"))


def test_local_session_creates_and_reuses_temp_checkpoint_dir():
    session = make_session_without_workspace("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir.removeprefix("file://")).is_dir()
    assert get_checkpoint_dir(session) == checkpoint_dir


def test_cached_unpersists_on_error(spark):
    df = spark.range(5)
    with pytest.raises(KeyError), cached(df):
        assert df.is_cached
        raise KeyError
    assert not df.is_cached
