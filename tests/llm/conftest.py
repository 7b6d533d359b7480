import io
import os
import pickle
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer


class PickleStub:
    """Stub that replaces every function, class and object during unpickling."""

    def __new__(cls, *args):
        return cls

    @staticmethod
    def __setstate__(state):
        pass


class WorkerUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "platewise"
        ), f"a task would import {module} for {name}"
        return PickleStub


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Assert that serialized tasks can be unpickled without importing ``platewise``.

    Local test workers can import the package, which would otherwise hide such a dependency.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, command):
        pickled = original_dumps(serializer, command)
        WorkerUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    """Return the directory containing the tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
