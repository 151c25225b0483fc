import tempfile

import pytest

from meterline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="meterline-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
