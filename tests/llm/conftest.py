import pytest

from oleometer.llm.lattice import Vocabulary
from tests.llm.corpus import build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample(samples):
    return samples / "sf0.001"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)
