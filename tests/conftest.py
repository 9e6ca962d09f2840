import pytest

from macropanel.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A non-UTC session time zone checks that results do not depend on it.
    session = local_session(cores="8", shuffle_partitions=8, timezone="America/Sao_Paulo")
    yield session
    session.stop()
