import pytest


@pytest.fixture(scope="session")
def corpus_dir(datasets) -> str:
    return str(datasets / "sf0.001")
