from contextlib import ExitStack

import pytest

from tripmill.sources.partitioned import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    unsorted_writes,
)


def test_restores_session_config_after_last_overlapping_write(spark):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, 2)
    first_write = ExitStack()
    first_write.enter_context(unsorted_writes(session))
    with pytest.raises(OSError), unsorted_writes(session):
        first_write.close()
        assert session.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
        raise OSError
    assert session.conf.get(OPEN_FILES_SETTING) == "2"
