"""The shared folder comes from the session and is never invented on a cluster."""

import pytest

from calltopics.config import TaxonomyConfig
from calltopics.session import shared_dir


class FakeConf:
    def get(self, key, default=None):
        return default


class FakeContext:
    master = "yarn"

    def getCheckpointDir(self):
        return None


class FakeSession:
    conf = FakeConf()
    sparkContext = FakeContext()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(FakeSession())


def test_session_setting_is_used(spark):
    assert shared_dir(spark) == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")


def test_fingerprint_follows_settings():
    assert TaxonomyConfig().fingerprint() == TaxonomyConfig().fingerprint()
    assert TaxonomyConfig().fingerprint() != TaxonomyConfig(max_topics=20).fingerprint()
