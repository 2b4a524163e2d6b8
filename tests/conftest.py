import os
import tempfile

import pytest

from panelforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="panelforge-tests-")
    s = build_session("local[4]", 8, extra={"spark.driver.memory": "6g",
                                           "spark.checkpoint.dir": os.path.join(work, "checkpoints")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
