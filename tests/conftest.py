from __future__ import annotations

import hypothesis
import pytest

from ratebook.plans.warehouse import Warehouse
from ratebook.session import build_local_session
from tests.odd_dataset import write_edge_case_dataset
from tests.support import CLUSTER_LIKE_SETTINGS, get_dataset_path, settings

# Generate deterministic examples and disable timing checks so results don't depend on machine speed.
hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use all cores and retry failed tasks once to mimic a cluster.
    session = build_local_session(
        "*,2",
        settings={
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(
        get_dataset_path("sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse at a path that breaks if interpreted as a glob pattern or URL."""
    return Warehouse(spark, str(tmp_path / "ware house [100%]"))


@pytest.fixture(params=["small_data_routes", "large_data_routes"])
def routes(request, spark):
    """Run a test against both the small-data and large-data code paths."""
    with settings(
        spark, CLUSTER_LIKE_SETTINGS if request.param == "large_data_routes" else {}
    ):
        yield
