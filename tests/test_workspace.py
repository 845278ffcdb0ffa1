from unittest import mock

import pytest

from ringlake.workspace import CHECKPOINT_DIR, materialize, create_scratch_dir
from tests.support.frames import values


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert values(df, "id") == [0, 1, 2]
    assert all(spark.conf.get(CHECKPOINT_DIR) in path for path in df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(session, "anything")
