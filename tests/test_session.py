from types import SimpleNamespace

import pytest

from tablework.session import CHECKPOINT_SETTING, scratch_folder, get_checkpoint_dir


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs://shared/work/"})
    first = scratch_folder(session, "job")
    second = scratch_folder(session, "job")
    assert first != second and first.startswith("hdfs://shared/work/job-")
    assert session.sparkContext.getCheckpointDir() == "hdfs://shared/work/"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert get_checkpoint_dir(make_stub_session("local[4]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {}))
