"""Where jobs write when no checkpoint folder is set."""

from types import SimpleNamespace

import pytest

from litmine.session import checkpoint_root


def session(master):
    """A stand-in for a session without a checkpoint folder."""
    found = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: found[-1] if found else None,
                              setCheckpointDir=found.append)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))


def test_local_session_gets_a_folder_once():
    spark = session("local[4]")
    assert checkpoint_root(spark) == checkpoint_root(spark)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_needs_a_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session(master))
